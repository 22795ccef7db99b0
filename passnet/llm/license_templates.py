"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from collections import Counter
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Format strings for one-line licence notices.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
)

# Licence names used in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": [
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "Unlicense": ["the Unlicense"],
}

# GNU licences as (variant, version), where the variant is the word before 'General' in the name.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero ", "3"),
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser ", "2.1"),
    "LGPL-3.0": ("Lesser ", "3"),
}

# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

# The published texts of short licences, and the standard file headers of long ones.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See {name} for more details.

You should have received a copy of {name} along with this program."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Text after this marker explains how to apply the licence. Copies often omit it, and its file header is a separate
# template.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_published_texts() -> dict[str, str]:
    """Load the licence texts bundled with this package, keyed by SPDX identifier."""
    folder = files("passnet.llm") / "license_texts"
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
    }


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates from published terms, short texts and headers, their unique paragraphs, notices and SPDX tags."""
    names = dict(_LICENSE_NAMES)
    texts = dict(_LICENSE_TEXTS)
    terms = {
        spdx_id: text.partition(_END_OF_TERMS)[0]
        for spdx_id, text in load_published_texts().items()
    }
    for spdx_id, (variant, version) in _GNU_LICENSES.items():
        name = f"the GNU {variant}General Public License"
        names[spdx_id] = [
            f"{name}, version {version}",
            f"the {spdx_id.split('-')[0]}v{version}",
        ]
        texts[spdx_id] = _GNU_HEADER.format(name=name, version=version)
    for conditions in _CC_VARIANTS:
        title = "-".join(
            _CC_CONDITIONS[condition] for condition in conditions.split("-")
        )
        full_name = f"a Creative Commons {title} 4.0 International License"
        names[f"CC-{conditions}-4.0"] = [f"CC {conditions} 4.0", full_name]
        # These licences share most of their text, so each needs its own title to avoid being classified as ShareAlike.
        terms.setdefault(
            f"CC-{conditions}-4.0",
            terms["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", title),
        )

    full_texts = [LicenseTemplate(*entry) for entry in texts.items()]
    paragraphs = [
        LicenseTemplate(spdx_id, part)
        for spdx_id, text in full_texts
        for part in text.split("\n\n")
    ]
    paragraph_counts = Counter(text for _, text in paragraphs)
    notices = [
        LicenseTemplate(spdx_id, fmt.format(name))
        for spdx_id in names
        for name in names[spdx_id]
        for fmt in _NOTICE_FORMATS
    ]
    tags = [
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in names
    ]
    unique_paragraphs = [
        paragraph for paragraph in paragraphs if paragraph_counts[paragraph.text] == 1
    ]
    return sorted(
        {
            *map(LicenseTemplate._make, terms.items()),
            *full_texts,
            *unique_paragraphs,
            *notices,
            *tags,
        }
    )
