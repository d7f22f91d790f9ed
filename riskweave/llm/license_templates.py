"""Text templates for common licences and licence notices."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive for a user of the text.
CATEGORIES = (
    "public domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)


class Template(NamedTuple):
    """A licence template. A ``{phrase in braces}`` distinguishes similar licences and must match contiguously."""

    license: str
    category: str
    text: str


# Maps (SPDX identifier, category) to the one-line notices for that licence.
_NOTICES = {
    ("MIT", "permissive"): (
        "Released under the {MIT License}",
        "Licensed under the {MIT License}",
    ),
    ("Apache-2.0", "permissive"): (
        "Licensed under the {Apache} License, Version {2.0}",
    ),
    ("BSD-2-Clause", "permissive"): ("Licensed under the {BSD 2-Clause} License",),
    ("BSD-3-Clause", "permissive"): ("Licensed under the {BSD 3-Clause} License",),
    ("ISC", "permissive"): ("Licensed under the {ISC License}",),
    ("MPL-2.0", "copyleft"): (
        "subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    ("GPL-2.0", "copyleft"): (
        "licensed under the {GNU General Public License}, {version 2}",
    ),
    ("GPL-3.0", "copyleft"): (
        "licensed under the {GNU General Public License}, {version 3}",
    ),
    ("LGPL-2.1", "copyleft"): (
        "licensed under the {GNU Lesser General Public License}, {version 2.1}",
    ),
    ("LGPL-3.0", "copyleft"): (
        "licensed under the {GNU Lesser General Public License}, {version 3}",
    ),
    ("AGPL-3.0", "copyleft"): (
        "licensed under the {GNU Affero General Public License}, {version 3}",
    ),
    ("CC0-1.0", "public domain"): (
        "Licensed under {CC0 1.0}",
        "dedicated to the public domain under {CC0}",
    ),
    ("CC-BY-4.0", "permissive"): (
        "Licensed under {CC BY 4.0}",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    ("CC-BY-SA-4.0", "copyleft"): (
        "Licensed under {CC BY-SA 4.0}",
        "licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License",
    ),
    ("CC-BY-NC-4.0", "non-commercial"): (
        "Licensed under {CC BY-NC 4.0}",
        "licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License",
    ),
    ("CC-BY-NC-SA-4.0", "non-commercial"): ("Licensed under {CC BY-NC-SA 4.0}",),
    ("CC-BY-NC-ND-4.0", "non-commercial"): ("Licensed under {CC BY-NC-ND 4.0}",),
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CONDITION = """
Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote} products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the {GNU %s Public License}
as published by the Free Software Foundation, either {version %s} of the License, or (at your option) any
later version.
"""

_UNLICENSE = """
This is free and {unencumbered} software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    *(
        Template(*licence, notice)
        for licence, notices in _NOTICES.items()
        for notice in notices
    ),
    *(
        Template(spdx_id, category, f"{{SPDX-License-Identifier: {spdx_id}}}")
        for spdx_id, category in _NOTICES
    ),
    Template("MIT", "permissive", _MIT),
    Template("ISC", "permissive", _ISC),
    Template("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "permissive", _BSD_CONDITIONS + _BSD_THIRD_CONDITION),
    Template("Apache-2.0", "permissive", _APACHE_HEADER),
    Template("GPL-2.0", "copyleft", _GNU_HEADER % ("General", "2")),
    Template("GPL-3.0", "copyleft", _GNU_HEADER % ("General", "3")),
    Template("LGPL-2.1", "copyleft", _GNU_HEADER % ("Lesser General", "2.1")),
    Template("LGPL-3.0", "copyleft", _GNU_HEADER % ("Lesser General", "3")),
    Template("AGPL-3.0", "copyleft", _GNU_HEADER % ("Affero General", "3")),
    Template("Unlicense", "public domain", _UNLICENSE),
    Template("All-Rights-Reserved", "proprietary", "{All rights reserved}"),
)
