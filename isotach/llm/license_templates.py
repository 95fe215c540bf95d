"""Templates for detecting common licences, as (SPDX identifier, text) pairs."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each licence in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "GPL-1.0": ["GNU General Public License, version 1", "GNU GPL v1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU LGPL v2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}
NOTICE_FORMATS = [
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Distributed under the terms of the {}",
]

# The title, version and date of each GNU licence, followed by their shared standard header.
GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}
GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {} as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version.
"""

BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""

# Grant clauses, titles or standard headers of the remaining licences.
LICENSE_TEXTS = [
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "Apache-2.0",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
        agreements. See the NOTICE file distributed with this work for additional information
        regarding copyright ownership. The ASF licenses this file to you under the Apache License,
        Version 2.0""",
    ),
    ("BSD-2-Clause", BSD_CLAUSES + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CLAUSES + BSD_THIRD_CLAUSE + BSD_DISCLAIMER),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
]

# Keyword patterns that distinguish similar licences. Each covers all spellings of its keyword.
LICENSE_MARKERS = [
    "apache",
    "mozilla|mpl",
    "general public|[al]?gpl",
    "lesser|library general|lgpl",
    "affero|agpl",
    "mit",
    "bsd",
    "isc",
    "cc|creative commons",
    "nc|non ?commercial",
    r"nd|no ?deriv\w*",
    "sa|share ?alike",
    "unlicense",
]

SPDX_TAG_PREFIX = "SPDX-License-Identifier: "
TEMPLATES = [
    *[(spdx, SPDX_TAG_PREFIX + spdx) for spdx in LICENSE_NAMES],
    *[
        (spdx, fmt.format(name))
        for spdx in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx]
        for fmt in NOTICE_FORMATS
    ],
    *[(spdx, GNU_HEADER.format(*metadata)) for spdx, metadata in GNU_LICENSES.items()],
    *[
        (spdx, "{} Version {}, {}".format(*metadata))
        for spdx, metadata in GNU_LICENSES.items()
    ],
    *LICENSE_TEXTS,
]
