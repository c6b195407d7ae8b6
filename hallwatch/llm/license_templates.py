"""Default phrases and notice templates for license detection."""

# Phrases keyed by label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# (label, template) pairs for standard public license notices. Words in square brackets are mandatory.
NOTICES = (
    ("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    ("apache-2.0", "[SPDX]-License-Identifier: [Apache-2.0]"),
    ("apache-2.0", "www.[apache.org/licenses/LICENSE-2.0]"),
    ("mit", "under the [MIT License]"),
    ("mit", "[SPDX]-License-Identifier: [MIT]"),
    (
        "mit",
        "Permission is hereby granted, [free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    (
        "bsd",
        "[Redistribution and use] in source and [binary forms], with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to [use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    ("gpl-2.0", "under the GNU [General Public License], version [2]"),
    ("gpl-3.0", "under the GNU [General Public License], version [3]"),
    (
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    (
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    ("lgpl", "the GNU [Lesser General Public License]"),
    ("agpl", "the GNU [Affero General Public License]"),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    ("epl", "under the terms of the [Eclipse Public License]"),
    (
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    ("cc0", "[CC0] 1.0 Universal"),
    ("cc-by", "a [Creative Commons Attribution]"),
    ("cc-by-nc", "[CC BY-NC]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nd", "[CC BY-ND]"),
    ("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    ("cc-by-sa", "[CC BY-SA]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
)
