"""Notices by which texts state their license, by SPDX identifier. A license may have several."""

# Identifiers that source files name in a line of their own.
SPDX = """
0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 CC0-1.0 CDDL-1.0 CDDL-1.1 ECL-2.0
EPL-1.0 EPL-2.0 EUPL-1.2 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA OFL-1.1
OpenSSL PostgreSQL PSF-2.0 Python-2.0 Ruby Unicode-3.0 Unlicense UPL-1.0 Vim W3C WTFPL Zlib
""".split()

CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _creative_commons(terms: str, version: str) -> list[tuple[str, str]]:
    """A Creative Commons license by its short name, its full name and its SPDX line."""
    license = f"CC-{terms}-{version}"
    return [(license, f"CC {terms} {version}"), (license, f"Creative Commons {CC_TERMS[terms]} {version}"), (license, f"SPDX-License-Identifier: {license}")]


def _gnu(license: str, work: str, name: str, version: str) -> list[tuple[str, str]]:
    """The usual notices of a GNU license: a short one, the header for a version or any later one, and two for one version only."""
    terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    return [
        (license, f"This work is licensed under the GNU {name}, version {version}."),
        (license, f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."),
        (license, f"{terms} as published by the Free Software Foundation, version {version} of the License."),
        (license, f"{terms} version {version} as published by the Free Software Foundation."),
    ]


_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the copyright holder."""
_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    *_gnu("GPL-2.0", "program", "General Public License", "2"),
    *_gnu("GPL-3.0", "program", "General Public License", "3"),
    *_gnu("LGPL-2.0", "library", "Library General Public License", "2"),
    *_gnu("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    *_gnu("LGPL-3.0", "library", "Lesser General Public License", "3"),
    *_gnu("AGPL-3.0", "program", "Affero General Public License", "3"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{_BSD} {_ADVERTISING} {_ENDORSEMENT}"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"{name}-{version}.0", f"{name}v{version}") for name, version in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3))),
    *((license, f"SPDX-License-Identifier: {license}") for license in SPDX),
    *(notice for terms in CC_TERMS for version in CC_VERSIONS for notice in _creative_commons(terms, version)),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
