"""Default license notice templates. Callers can supply their own instead, such as full license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. A match must contain all ``required`` words, regardless of alignment score."""

    license: str
    text: str
    required: str = ""


# Creative Commons license elements, mapped from abbreviation to full name.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses as (SPDX identifier, distinguishing name, version).
_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]

# Standard notices and distinctive phrases, labelled with their SPDX identifier.
_TEXT_TEMPLATES = [
    LicenseTemplate("MIT", "Released under the MIT License", "MIT"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "free charge",
    ),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("BSD-2-Clause", "Licensed under the BSD 2-Clause License", "BSD 2"),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products",
    ),
    LicenseTemplate("BSD-3-Clause", "Licensed under the BSD 3-Clause License", "BSD 3"),
    LicenseTemplate("ISC", "Released under the ISC License", "ISC"),
    LicenseTemplate(
        "ISC",
        "distribute this software for any purpose with or without fee is hereby granted",
        "fee",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2",
    ),
    LicenseTemplate("CC0-1.0", "Dedicated to the public domain under CC0 1.0", "CC0"),
    LicenseTemplate(
        "Unlicense",
        "free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    *(
        LicenseTemplate(
            spdx_id, notice_format.format(name, version), f"GNU {name} {version}"
        )
        for spdx_id, name, version in _GNU_LICENSES
        for notice_format in (
            "licensed under the GNU {} Public License, version {}",
            "the GNU {} Public License as published by the Free Software Foundation, either version {}",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}",
            f"Licensed under {name} {version}",
            f"{elements} {version}",
        )
        for short_name, full_name in _CREATIVE_COMMONS_NAMES.items()
        for version in ("3.0", "4.0")
        for name, elements in (
            (f"CC {short_name}", short_name),
            (f"a Creative Commons {full_name}", full_name),
        )
    ),
]

_SPDX_IDENTIFIERS = sorted({template.license for template in _TEXT_TEMPLATES})

LICENSE_TEMPLATES = [
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in _SPDX_IDENTIFIERS
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]
