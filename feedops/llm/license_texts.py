"""Licence names and standard notices in their publishers' wording, plus negative examples for training."""

# Common names of each licence family, and excerpts from its text or recommended notice.
LICENSE_TEMPLATES = {
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "BSD": [
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "CC-BY": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "LGPL-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "MIT License",
        "MIT Licence",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL": [
        "Mozilla Public License",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    "public-domain": [
        "CC0 1.0",
        "CC0 1.0 Universal Public Domain Dedication",
        "The Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ],
}

# Phrases that precede a licence name but do not identify its family.
NOTICE_PREFIXES = [
    "",
    "Available under",
    "Copyright 2020 the authors. Distributed under the terms of the",
    "License:",
    "Licensed under the",
    "Released under the",
    "SPDX-License-Identifier:",
    "This work is licensed under a",
]

# Boilerplate clauses shared by many licences, which do not identify a family either.
COMMON_CLAUSES = [
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
    "The above copyright notice and this permission notice shall be included in all copies.",
    "Redistributions of source code must retain this list of conditions and the following disclaimer.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
    "You may obtain a copy of the License, either version 3 or (at your option) any later version.",
]

# Licences from other families, which must not be misclassified as a listed one.
UNLISTED_LICENSES = [
    "Artistic License 2.0",
    "Business Source License 1.1",
    "Eclipse Public License, version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Server Side Public License",
]

# Ambiguous names that do not identify a licence on their own.
BARE_NAMES = ["Apache", "BSD", "CC", "GNU", "ISC", "MIT", "Mozilla"]

# Synthetic sentences that share vocabulary with licence notices but refer to no listed family.
HARD_NEGATIVES = [
    "A driving license is required, and the general public may apply for one free of charge.",
    "All seats are reserved, and the rights of each person are granted by the following conditions.",
    "International teams do creative work in the House of Commons, with or without attribution.",
    "She studied at MIT and wrote software for the foundation.",
    "The Apache helicopter and version 2.0 of the program were shown to the public.",
    "This file runs on GNU and BSD systems and in Mozilla browsers from version 3.0 or 4.0.",
    "This software is licensed under the Example Public License, version 1.0.",
    "You should have received a copy of the letter, with a cc to the publisher, by now.",
]
