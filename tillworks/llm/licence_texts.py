"""Built-in licence data: full texts of short licences, digests of long ones, and common licence notices."""

from __future__ import annotations

from itertools import product

# The standard texts of short licences, without their titles and copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENCE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
    "Zlib": ZLIB,
}
# Accepted text variants, and the standard headers used in place of long licences.
LICENCE_VARIANTS = [
    (
        "MIT",
        MIT.replace(
            "this permission notice",
            "this permission notice (including the next paragraph)",
        ),
    ),
    ("ISC", ISC.replace("and/or", "and")),
    ("Apache-2.0", APACHE_HEADER),
    ("MPL-2.0", MPL_HEADER),
]
# A title uses either the full SPDX identifier ({0}) or its prefix ({1}).
TITLE_TEMPLATES = (
    "",
    "{0} License",
    "The {0} License",
    "The {0} License ({0})",
    "{1} License",
    "The {1} License",
)

# Canonical digests of long licences, as computed by ``scan_licences`` from the published texts. Apache-2.0 has three
# variants: full, without the appendix, and also without the closing line. GPL-3.0 has one per URL in its last line.
DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("Apache-2.0", "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "71966d28cf48d052fef20b895c2db047fb37c6fe2f73ed3358533e3b15417175"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
]

# Licence families keyed by SPDX prefix, as (names, versions).
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
LICENCE_FAMILIES = {
    "Apache": (("Apache", "Apache License"), ("1.1", "2.0")),
    "GPL": (("GPL", "GNU GPL", "GNU General Public License"), ("2.0", "3.0")),
    "LGPL": (("LGPL", "GNU LGPL", "GNU Lesser General Public License"), ("2.1", "3.0")),
    "AGPL": (("AGPL", "GNU AGPL", "GNU Affero General Public License"), ("3.0",)),
    "GFDL": (("GFDL", "GNU Free Documentation License"), ("1.2", "1.3")),
    "MPL": (("MPL", "Mozilla Public License"), ("1.1", "2.0")),
    "EPL": (("EPL", "Eclipse Public License"), ("1.0", "2.0")),
    "CC0": (("CC0", "Creative Commons Zero"), ("1.0",)),
    "CC-BY": (("CC BY", "Creative Commons Attribution"), CREATIVE_COMMONS_VERSIONS),
    "CC-BY-SA": (
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
        CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-ND": (
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
        CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-NC": (
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
        CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-NC-SA": (("CC BY-NC-SA",), CREATIVE_COMMONS_VERSIONS),
    "CC-BY-NC-ND": (("CC BY-NC-ND",), CREATIVE_COMMONS_VERSIONS),
}

# The parts of a notice such as "This work is licensed under the ... license".
NOTICE_SUBJECTS = ("", "This work is")
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_OBJECTS = ("{}", "the {}", "the {} license")
VERSION_WORDS = ("", "v", "version")

RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def get_built_in_licences() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for every built-in licence variant and notice."""
    aliases = [(licence, licence) for licence in LICENCE_TEXTS]
    for family, (titles, versions) in LICENCE_FAMILIES.items():
        for title, version_prefix, version in product(titles, VERSION_WORDS, versions):
            version_numbers = dict.fromkeys([version, version.removesuffix(".0")])
            aliases += [
                (f"{family}-{version}", f"{title} {version_prefix} {number}")
                for number in version_numbers
            ]
    return [
        RIGHTS_RESERVED,
        *(
            (licence, f"{title.format(licence, licence.partition('-')[0])}\n{text}")
            for (licence, text), title in product(
                [*LICENCE_TEXTS.items(), *LICENCE_VARIANTS], TITLE_TEMPLATES
            )
        ),
        *(
            (licence, f"SPDX-License-Identifier: {licence}")
            for licence in dict(aliases)
        ),
        *(
            (licence, f"{subject} {verb} under {template.format(name)}")
            for (licence, name), subject, verb, template in product(
                aliases, NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_OBJECTS
            )
        ),
    ]
