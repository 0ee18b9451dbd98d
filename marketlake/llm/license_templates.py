"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple

from marketlake.llm.license_texts import LONG_TEXTS


class Template(NamedTuple):
    """A license text or notice. Key phrases in [brackets] identify it and must match word for word.

    The text may begin with an ``opening`` that is enough to identify a truncated license.
    """

    license: str
    kind: str
    text: str
    opening: str = ""


# License names that follow "under" in one-line statements such as "Released under the MIT License".
_LICENSE_NAMES = {
    "AGPL-3.0": ["the [GNU Affero General Public License] version [3]"],
    "Apache-2.0": ["the [Apache License] Version [2.0]", "the [Apache 2.0] License"],
    "BSD-2-Clause": ["the [BSD 2-Clause] License"],
    "BSD-3-Clause": ["the [BSD 3-Clause] License"],
    "BSL-1.0": ["the [Boost Software License] Version 1.0"],
    "CC-BY-4.0": [
        "[CC BY 4.0]",
        "a [Creative Commons Attribution 4.0] International License",
    ],
    "CC-BY-NC-4.0": [
        "[CC BY-NC 4.0]",
        "a [Creative Commons Attribution-NonCommercial 4.0] International License",
    ],
    "CC-BY-NC-ND-4.0": ["[CC BY-NC-ND 4.0]"],
    "CC-BY-NC-SA-4.0": ["[CC BY-NC-SA 4.0]"],
    "CC-BY-ND-4.0": ["[CC BY-ND 4.0]"],
    "CC-BY-SA-4.0": [
        "[CC BY-SA 4.0]",
        "a [Creative Commons Attribution-ShareAlike 4.0] International License",
    ],
    "CC0-1.0": ["[CC0 1.0] Universal"],
    "EPL-2.0": ["the [Eclipse Public License] [2.0]"],
    "GPL-2.0": ["the [GNU General Public License] version [2]"],
    "GPL-3.0": ["the [GNU General Public License] version [3]"],
    "ISC": ["the [ISC License]"],
    "LGPL-2.1": ["the [GNU Lesser General Public License] version [2.1]"],
    "LGPL-3.0": ["the [GNU Lesser General Public License] version [3]"],
    "MIT": ["the [MIT License]"],
    "MPL-2.0": ["the [Mozilla Public License] [2.0]"],
}
_VERBS = ("Licensed", "Released", "Distributed")

# Standard GNU file header, and the name and version substituted into it for each license.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the [GNU {0} Public License] as published by the Free Software Foundation, either
[version {1} of] the License, or (at your option) any later version."""
_GNU_VARIANTS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Other standard file headers.
_NOTICES = {
    "Apache-2.0": """Licensed under the [Apache License, Version 2.0] (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "LicenseRef-All-Rights-Reserved": "[All rights reserved]",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License], v.
[2.0]. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
}

# The opening paragraphs of the short licenses.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_OPENINGS = {
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names
of its contributors may be used to [endorse or promote] products derived from this software without
specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, [provided that] the above copyright notice and this permission
notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "Unlicense": """This is free and unencumbered software released into the [public domain]. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no
event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:""",
}

# The remaining text of each license after its opening.
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_REMAINDERS = {
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "MIT": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "Unlicense": """In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "Zlib": """1. The origin of this software must not be misrepresented; you must not claim that
you wrote the original software. If you use this software in a product, an acknowledgment in the
product documentation would be appreciated but is not required. 2. Altered source versions must be
plainly marked as such, and must not be misrepresented as being the original software. 3. This
notice may not be removed or altered from any source distribution.""",
}

TEMPLATES = (
    *(
        Template(license_id, "statement", f"{verb} under {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for verb in _VERBS
    ),
    *(
        Template(license_id, "notice", _GNU_NOTICE.format(*variant))
        for license_id, variant in _GNU_VARIANTS.items()
    ),
    *(Template(license_id, "notice", text) for license_id, text in _NOTICES.items()),
    *(
        Template(license_id, "text", f"{opening} {_REMAINDERS[license_id]}", opening)
        for license_id, opening in _OPENINGS.items()
    ),
    *(Template(license_id, "text", text) for license_id, text in LONG_TEXTS.items()),
)
