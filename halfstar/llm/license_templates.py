"""Default templates for license detection: license names and standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to match. Square brackets mark key phrases that a match must contain."""

    label: str
    wording: str


# Unversioned mentions of a license family.
MENTION_TEMPLATES = (
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("gpl", "[General Public License]"),
)

# Versioned license names and standard file header notices.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "GNU [Affero General Public License]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "[Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products] derived "
        "from this software without specific [prior written permission]",
    ),
    LicenseTemplate("bsd-3-clause", "[SPDX-License-Identifier: BSD-3-Clause]"),
    LicenseTemplate("bsl-1.0", "[Boost Software License, Version 1.0]"),
    LicenseTemplate("cc-by-4.0", "[CC BY 4.0]"),
    LicenseTemplate("cc-by-4.0", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc-4.0", "[CC BY-NC 4.0]"),
    LicenseTemplate(
        "cc-by-nc-4.0", "[Creative Commons Attribution-NonCommercial 4.0] International"
    ),
    LicenseTemplate("cc-by-sa-4.0", "[CC BY-SA 4.0]"),
    LicenseTemplate(
        "cc-by-sa-4.0", "[Creative Commons Attribution-ShareAlike 4.0] International"
    ),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl-2.0", "[Eclipse Public License] v. [2.0]"),
    LicenseTemplate("gpl-2.0", "[GNU General Public License, version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate("gpl-3.0", "[GNU General Public License, version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), [to deal in the Software] '
        "without restriction",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES
