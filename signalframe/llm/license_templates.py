"""Notice and license text templates used to detect common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A match must contain all ``key_words``, which distinguish it from similar licenses."""

    license: str
    text: str
    key_words: str = ""


# Maps Creative Commons license abbreviations to their full names.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Each entry is (SPDX identifier, name used in a one-line notice, required keywords from that name).
_LICENSE_NAMES = [
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (f"CC-{code}-4.0", f"CC {code} 4.0", f"CC {code} 4")
        for code in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        (
            f"CC-{code}-4.0",
            f"a Creative Commons {full_name} 4.0 International License",
            f"{full_name} 4",
        )
        for code, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    ),
]

_NOTICE_FORMATS = ("Licensed under {}", "Released under {}")

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, notice.format(title), keywords)
        for spdx_id, title, keywords in _LICENSE_NAMES
        for notice in _NOTICE_FORMATS
    ),
    *sorted(
        {
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
            for spdx_id, _, _ in _LICENSE_NAMES
        }
    ),
    LicenseTemplate("Proprietary", "All rights reserved"),
    LicenseTemplate("GPL-2.0", _GNU_HEADER.format("", "2"), "2"),
    LicenseTemplate("GPL-3.0", _GNU_HEADER.format("", "3"), "3"),
    LicenseTemplate("LGPL-2.1", _GNU_HEADER.format("Lesser", "2.1"), "Lesser 2"),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format("Lesser", "3"), "Lesser 3"),
    LicenseTemplate("AGPL-3.0", _GNU_HEADER.format("Affero", "3"), "Affero 3"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache 2",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "Mozilla 2",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        "endorse",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)
