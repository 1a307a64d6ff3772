"""Default templates for licence scanning: the usual titles and grant texts of common licences.

Square brackets mark a template's required phrases (its ``names``). A passage must contain them to
match that licence, no matter how similar the rest of its wording is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# SPDX value for a licence that is present but was not recognised.
UNKNOWN_LICENSE = "NOASSERTION"

# SPDX identifiers, mapped to the titles used for them in licence notices.
_TITLES = {
    "AGPL-3.0": (
        "the GNU [Affero General] Public License, [version 3]",
        "the [AGPLv3]",
    ),
    "Apache-2.0": (
        "the [Apache License], [Version 2.0]",
        "the [Apache License 2.0]",
        "the [Apache 2.0 license]",
    ),
    "BSD-2-Clause": ("the [BSD] [2-Clause] License",),
    "BSD-3-Clause": ("the [BSD] [3-Clause] License",),
    "CC-BY-4.0": ("[CC BY 4.0]", "Creative [Commons Attribution 4.0]"),
    "CC-BY-NC-4.0": (
        "[CC BY-NC 4.0]",
        "Creative Commons [Attribution-NonCommercial 4.0]",
    ),
    "CC-BY-NC-SA-4.0": (
        "[CC BY-NC-SA 4.0]",
        "Creative Commons [Attribution-NonCommercial-ShareAlike 4.0]",
    ),
    "CC-BY-ND-4.0": (
        "[CC BY-ND 4.0]",
        "Creative Commons [Attribution-NoDerivatives 4.0]",
    ),
    "CC-BY-SA-4.0": ("[CC BY-SA 4.0]", "Creative Commons [Attribution-ShareAlike 4.0]"),
    "CC0-1.0": ("[CC0 1.0] Universal",),
    "EPL-2.0": ("the [Eclipse Public] License [2.0]",),
    "GFDL-1.2": ("the GNU [Free Documentation] License, [Version 1.2]",),
    "GFDL-1.3": ("the GNU [Free Documentation] License, [Version 1.3]",),
    "GPL-2.0": (
        "the [GNU General] Public License, [version 2]",
        "the [GPLv2]",
        "GNU [GPL v2]",
    ),
    "GPL-3.0": (
        "the [GNU General] Public License, [version 3]",
        "the [GPLv3]",
        "GNU [GPL v3]",
    ),
    "ISC": ("the [ISC License]",),
    "LGPL-2.0": ("the GNU [Library General] Public License, [version 2]",),
    "LGPL-2.1": (
        "the GNU [Lesser General] Public License, [version 2.1]",
        "the [LGPLv2.1]",
    ),
    "LGPL-3.0": (
        "the GNU [Lesser General] Public License, [version 3]",
        "the [LGPLv3]",
    ),
    "MIT": ("the [MIT License]",),
    "MPL-1.1": ("the [Mozilla Public] License, Version [1.1]",),
    "MPL-2.0": ("the [Mozilla Public] License, Version [2.0]",),
    "Unlicense": ("[the Unlicense]",),
}
_TITLE_PREFIXES = (
    "",
    "Licensed under ",
    "Released under ",
    "This work is licensed under ",
)
_TAGS = ("SPDX-License-[Identifier: {}]", "[License: {}]", "Licensed [under {}]")
# Generic phrases that identify a passage as a licence notice, regardless of the licence.
_NOTICES = (
    "[SPDX-License-Identifier]:",
    "[Licensed under] the License",
    "This work is [licensed under] a license",
    "[Released under] the [License]",
    "[Distributed under] the terms of the [License]",
)

# Grant clauses from the licence texts or from their standard file headers.
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the [GNU {}] Public License as published by the Free Software Foundation, either [version {}] "
    "of the License, or (at your option) any later version."
)
_BSD = (
    "[Redistribution and use] in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form [must reproduce] the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GRANTS = {
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "Apache-2.0": 'Licensed under the [Apache License], [Version 2.0] (the "License"); you may not '
    "use this file except in compliance with the License. You may obtain a copy of the License at. "
    "Unless required by applicable law or agreed to in writing, software distributed under the "
    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} Neither the name of the copyright holder nor the names of its "
    "contributors may be used to [endorse or promote] products derived from this software without "
    "specific prior written permission.",
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "ISC": "[Permission to use], copy, modify, and/or distribute this software for any purpose "
    "[with or without fee] is hereby granted, provided that the above copyright notice and this "
    "permission notice appear in all copies.",
    "LGPL-2.0": _GNU.format("Library General", "2"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "MIT": "Permission is [hereby granted, free of charge], to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), [to deal] in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public] License, "
    "[v. 2.0]. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "Unlicense": "This is [free and unencumbered] software released into the [public domain].",
    ALL_RIGHTS_RESERVED: "[All rights reserved].",
}


def iter_license_templates() -> Iterator[tuple[str, str, list[str]]]:
    """Yield the licence identifier, text and required phrases of each template."""
    templates = [*_GRANTS.items(), *((UNKNOWN_LICENSE, notice) for notice in _NOTICES)]
    for license_id, titles in _TITLES.items():
        templates += [(license_id, tag.format(license_id)) for tag in _TAGS]
        templates += [
            (license_id, prefix + title)
            for title in titles
            for prefix in _TITLE_PREFIXES
        ]
    for license_id, text in templates:
        yield license_id, re.sub(r"[][]", "", text), re.findall(r"\[(.*?)]", text)
