import time

import pytest

from deskpulse.llm.licenses import NAMED, SENTENCES, apply_rules, identify, scan_licenses

BSD = """ * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSE = " * 3. Neither the name of the holder may be used to endorse or promote products.\n"
AS_IS = ' * This software is provided by the holders "as is" and any express warranties are disclaimed.\n'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies.
The software is provided "as is", without warranty of any kind."""


@pytest.mark.parametrize(
    "text,licenses",
    [
        ("Some prose.\nLicensed under the Apache License, Version 2.0.\nMore.", ["Apache-2.0"]),
        ("Released under the\n  MIT License.", ["MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3"]),
        ("under the GNU Lesser General Public License", ["LGPL-any"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Available under CC-BY-SA-4.0.", ["CC-BY-SA-4.0"]),
        (BSD + ENDORSE + AS_IS, ["BSD-3-Clause"]),
        (BSD + AS_IS, ["BSD-2-Clause"]),
        (MIT, ["MIT"]),
        (MIT + " Or licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("// SPDX-License-Identifier: MPL-2.0\n", ["MPL-2.0"]),
        ("The driver lost his licence. Permission was refused.", []),
        ("", []),
    ],
)
def test_known_statements(text, licenses):
    assert apply_rules(identify(text)[0]) == licenses


def test_unknown_statements_are_counted(make_docs):
    docs = make_docs((1, "Licensed under the Moon License. All good."), (2, None), (3, ""), (4, "plain " * 50_000), (1, "x"))
    rows = scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.licenses, r.unknown) for r in rows) == [(1, [], 0), (1, [], 1), (2, [], 0), (3, [], 0), (4, [], 0)]
    assert scan_licenses(docs.limit(0)).count() == 0


#: One sentence for each identifier.
KNOWN = {
    "gfdl": "Under the GNU Free Documentation License",
    "or-later": "Or, at your option, any later version",
    "ms-pl": "Subject to the Microsoft Public License",
    "wtfpl": "Under the Do What The Fuck You Want To Public License",
    "hpnd-grant": "Permission to use, copy, modify, and distribute this software and its documentation for any purpose",
    "hpnd-free": "Use without fee, and without a written agreement is hereby granted",
    "mit-advertising": "The name shall not be used in advertising or otherwise to promote the sale of this software",
    "boost": "Under the Boost Software License",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "apache": "Under the Apache License, Version 2.0",
    "agpl": "Under the GNU Affero General Public License",
    "lgpl": "Under the GNU Library General Public License",
    "gpl": "Under the GNU General Public License",
    "mit-name": "Subject to the terms of the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": "The above copyright notice and this permission notice shall be included",
    "isc-grant": "Permission to use, copy, modify, and distribute this software for any purpose",
    "bsd-forms": "Redistribution and use in source and binary forms",
    "bsd-source": "Redistributions of source code must retain the notice",
    "bsd-binary": "Redistributions in binary form must reproduce the notice",
    "mit-free": "To permit persons to whom the software is furnished to do so",
    "isc-free": "Use with or without fee is hereby granted",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display a line",
    "bsd-endorse": "Neither the name of the holder may be used to endorse or promote products",
    "as-is": "The software is provided as is",
    "cc0": "Available under CC0 1.0",
    "cc": "Available under CC BY-SA 4.0",
    "spdx": "SPDX-License-Identifier: MIT",
    "reserved": "All rights reserved",
} | {name.lower(): f"Under the {words} license" for name, words in NAMED}


def test_every_known_sentence_is_found_alone_and_wrapped(make_docs):
    assert set(KNOWN) == {name for name, *_ in SENTENCES}
    texts = [form for s in KNOWN.values() for form in (s, s.replace(" ", "\n"), s.replace(" ", "\n * "))]
    rows = scan_licenses(make_docs(*enumerate(texts))).collect()
    found = {r.doc_id: [s.removesuffix("-2.0").removesuffix("-1.0") for s in r.sentences] for r in rows}
    for i, name in enumerate(n for n in KNOWN for _ in range(3)):
        assert len(found[i]) == 1 and found[i][0].startswith(name), texts[i]


GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {0} as published by the Free Software Foundation{1} version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the
{0} for more details.

You should have received a copy of the {0} along with this program. If not, see
<https://www.gnu.org/licenses/>."""
AS_IS_ALL = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS. See the License for the specific language governing permissions and limitations under the License.""",
    "GPL-3-or-later": GNU.format("GNU General Public License", ", either", 3),
    "GPL-2-or-later": GNU.format("GNU General Public License", "; either", 2),
    "LGPL-2.1-or-later": GNU.format("GNU Lesser General Public License", "; either", 2.1),
    "AGPL-3-or-later": GNU.format("GNU Affero General Public License", ", either", 3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or
copy at http://www.boost.org/LICENSE_1_0.txt)""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

""" + AS_IS_ALL,
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\n" + AS_IS_ALL
    + "\n\nFor more information, please refer to <https://unlicense.org>",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

""" + AS_IS_ALL,
    "MIT-0": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, and to permit persons to whom the
Software is furnished to do so.

""" + AS_IS_ALL,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

""" + AS_IS_ALL,
    "BSD-4-Clause": BSD.replace(" * ", "") + """3. All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the holder.
""" + (ENDORSE + AS_IS).replace(" * ", "").replace("3.", "4."),
    "NCSA": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal with the Software without restriction, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

Redistributions of source code must retain the above copyright notice and this list of conditions.
Redistributions in binary form must reproduce the above copyright notice and this list of conditions.
Neither the names of the holders, nor the names of its contributors may be used to endorse or promote products.

""" + AS_IS_ALL,
    "HPND": """Permission to use, copy, modify, and distribute this software and its documentation for any purpose and
without fee is hereby granted, provided that the above copyright notice appear in all copies.""",
    "PostgreSQL": """Permission to use, copy, modify, and distribute this software and its documentation for any purpose,
without fee, and without a written agreement is hereby granted, provided that the above copyright notice and this
paragraph appear in all copies.""",
    "GFDL-1.3-or-later": """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation; with no Invariant
Sections. A copy of the license is included in the section entitled "GNU Free Documentation License".""",
    "Artistic-2.0": "You can redistribute it and/or modify it under the terms of the Artistic License (2.0).",
    "OFL-1.1": """This Font Software is licensed under the SIL Open Font License, Version 1.1.
This license is copied below, and is also available with a FAQ at: https://openfontlicense.org""",
    "CDDL-1.0": """The contents of this file are subject to the terms of the Common Development and Distribution License,
Version 1.0 only (the "License"). You may not use this file except in compliance with the License.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License.""",
    "WTFPL": """You can redistribute it and/or modify it under the terms of the Do What The Fuck You Want To Public License,
Version 2, as published by Sam Hocevar.""",
    "EUPL-1.2": """Licensed under the EUPL, Version 1.2 or - as soon they will be approved by the European Commission -
subsequent versions of the EUPL (the "Licence"); You may not use this work except in compliance with the Licence.""",
    "PSF-2": "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2",
    "MS-PL": "This source is subject to the Microsoft Public License (Ms-PL).",
    "ODbL-1.0": "made available under the Open Database License 1.0: http://opendatacommons.org/licenses/odbl/1.0/",
    "UPL-1.0": "Licensed under the Universal Permissive License v 1.0 as shown at https://oss.oracle.com/licenses/upl",
    "OSL-3.0": "Licensed under the Open Software License version 3.0",
    "AFL-3.0": "Licensed under the Academic Free License version 3.0",
    "BUSL-1.1": "Use of this software is governed by the Business Source License 1.1 included in the file.",
    "CC0-1.0": "This work is marked with CC0 1.0 Universal.",
    "CC-BY-NC-SA-4.0": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
}

NOTICES["X11"] = NOTICES["MIT"] + """

Except as contained in this notice, the name of the holder shall not be used in advertising or otherwise to promote the
sale, use or other dealings in this Software without prior written authorization."""


@pytest.mark.parametrize("name", NOTICES)
@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", "-- ", ";; "])
def test_standard_notices(name, mark):
    text = "".join(f"{mark}{line}\n" for line in NOTICES[name].split("\n"))
    found, unknown = identify(text)
    assert apply_rules(found) == [name]
    assert unknown == 0


@pytest.mark.parametrize(
    "text,licenses",
    [
        ("under the terms of version 2 of the GNU General Public License.", ["GPL-2"]),
        ("Under either of the Apache License, Version 2.0 or the MIT License.", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["MIT", "Apache-2.0"]),
        ("The GNU General Public License and the Apache License, Version 2.0.", ["GPL-any", "Apache-2.0"]),
    ],
)
def test_several_licences_and_leading_versions(text, licenses):
    assert apply_rules(identify(text)[0]) == licenses


@pytest.mark.parametrize(
    "text,licenses",
    [
        ("This file is not licensed under the MIT License.", []),
        ("It is no longer available under the terms of the GNU General Public License.", []),
        ("Not under the Apache License, Version 2.0, but under the MIT License.", ["MIT"]),
        ("Do not remove the Apache License, Version 2.0 header.", ["Apache-2.0"]),
    ],
)
def test_denied_licences_are_not_stated(text, licenses):
    assert identify(text)[1] == 0
    assert apply_rules(identify(text)[0]) == licenses


@pytest.mark.parametrize(
    "phrase",
    ["software is provided ", "neither the name of endorse or promot ", "version 2 (gnu general ", "gnu general public license ", "licen...."],
)
def test_long_texts_of_repeated_phrases_take_time_by_their_length(phrase):
    start = time.process_time()
    identify(phrase * (1_000_000 // len(phrase)))
    assert time.process_time() - start < 20
