"""Built-in licence texts and notices for the licence scanner, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

PROPRIETARY = "LicenseRef-Proprietary"

# Aliases used for each licence in notices.
LICENCE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GNU GPL v2",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GNU GPL v3",
        "GPLv3",
    ],
    "ISC": [],
    "LGPL-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPL v2.1",
        "LGPLv2.1",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
}

# Conditions and versions that are combined to generate the Creative Commons licence names.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("2.0", "3.0", "4.0")

# Phrases that precede and follow the licence name in a one-sentence notice.
NOTICE_PARTS = (
    ["", "This work is", "This project is", "This software is"],
    ["licensed under", "released under", "distributed under"],
    ["", "a", "the", "the terms of the"],
)
NOTICE_SUFFIXES = ("", "license")

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Full texts of short licences, plus the standard Apache licence header.
LICENCE_TEXTS = {
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
}

# Canonical digests of long licences, computed from their official plain-text versions.
LICENCE_DIGESTS = {
    "Apache-2.0": "41e50b76e248eaa7707d56a8eca783e406587937a9c94209b332aa6e1fe29ef9",
    "CC0-1.0": "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",
    "GFDL-1.3": "c90347e818d2032f8bd8634392486b6742f7f9d948922af420eccefab1ca4cbf",
    "GPL-2.0": "5f582fd68e33d4340f0e0f873a5fc53d40ab82aeee6fe4d646592a6935a5c92c",
    "GPL-3.0": "893a87f2839a793e8a93b8aca7fa8cee3519f7e986b56ee9d85e04851fd95b82",
    "LGPL-2.1": "0ddab09ff30deb21a6147d8e467347dcf7690d0f53c5c6dd2198e8b8f28fa2b2",
    "LGPL-3.0": "4a52467590985a3e3292fb84b0361a797093e2bf5d268841007c33ea693cb9ee",
    "MPL-2.0": "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
}


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield an (SPDX identifier, text) pair for every built-in text and notice variant."""
    yield PROPRIETARY, "All rights reserved."
    for licence, text in LICENCE_TEXTS.items():
        titles = (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        )
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield licence, f"{title}\n{rights_notice}\n{text}"
    cc_names = {
        f"CC-{code}-{version}": [
            f"Creative Commons {conditions} {version} {scope}"
            for scope in ("", "International")
        ]
        for (code, conditions), version in product(CC_CONDITIONS.items(), CC_VERSIONS)
    }
    for licence, names in (LICENCE_NAMES | cc_names).items():
        for suffix in ("", "-only", "-or-later") if "GPL" in licence else ("",):
            yield licence, f"SPDX-License-Identifier: {licence}{suffix}"
        for parts in product(*NOTICE_PARTS, [licence, *names], NOTICE_SUFFIXES):
            yield licence, " ".join(parts)
