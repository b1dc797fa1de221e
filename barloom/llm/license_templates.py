"""Standard notice templates for common licenses, labeled by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any
way out of the use of this software, even if advised of the possibility of such damage."""

_NAMES = [
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "the Unlicense"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *((spdx, spdx) for spdx in (*_GNU_LICENSES, *_CREATIVE_COMMONS)),
    *(
        (spdx, f"a Creative Commons {terms} 4.0 International License")
        for spdx, terms in _CREATIVE_COMMONS.items()
    ),
]
_GRANTS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
]
# The headings of the full license texts.
_TITLES = [
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]
_NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "Released under",
    "This work is licensed under",
)

# Match each license by its grant text, heading, name (with common notice prefixes) or SPDX tag.
TEMPLATES = (
    *_GRANTS,
    *_TITLES,
    *(
        (spdx, f"{prefix} {name}")
        for spdx, name in _NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_NAMES)),
)
