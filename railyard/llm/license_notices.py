"""Wordings by which texts name their license, by license identifier.

``PASSAGES`` stand in the headers that licenses ask for and in the full texts
of the licenses, several of each text, so that a text without its title or cut
short is found as well.  ``NAMES`` are the names that follow a phrase such as
"licensed under the".
"""

from __future__ import annotations

PASSAGES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above",
    ),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from",
        "the names of its contributors may not be used to endorse or promote products derived from",
    ),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0",
        "obtaining a copy of the software and accompanying documentation covered by this license",
    ),
    "GPL-1.0": (
        "GNU General Public License as published by the Free Software Foundation; either version 1",
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        "GNU General Public License as published by the Free Software Foundation; version 2",
        "GNU General Public License version 2 as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "The Program, below, refers to any such program or work, and a work based on the Program means either the Program or any derivative work",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        "GNU General Public License as published by the Free Software Foundation, version 3",
        "GNU General Public License version 3 as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    ),
    "LGPL-2.0": (
        "GNU Library General Public License as published by the Free Software Foundation; either version 2",
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
        "GNU Lesser General Public License version 2.1 as published by the Free Software Foundation",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "This license, the Lesser General Public License, applies to some specially designated software packages",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
        "GNU Lesser General Public License version 3 as published by the Free Software Foundation",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
        "GNU Affero General Public License as published by the Free Software Foundation, version 3",
        "GNU Affero General Public License version 3 as published by the Free Software Foundation",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    ),
    "GFDL": ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0 1. Definitions",
        "Covered Software means Source Code Form to which the initial Contributor has attached the notice in Exhibit A",
    ),
    "EPL-1.0": ("the terms of the Eclipse Public License v1.0", "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (AGREEMENT)"),
    "EPL-2.0": ("the terms of the Eclipse Public License 2.0", "the terms of the Eclipse Public License v. 2.0", "the terms of the Eclipse Public License v2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    ),
    "CC0-1.0": (
        "has waived all copyright and related or neighboring rights to",
        "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
        "Creative Commons Legal Code CC0 1.0 Universal",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ),
    "WTFPL": ("DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE",),
    "Artistic-1.0": ("The intent of this document is to state the conditions under which a Package may be copied",),
    "Artistic-2.0": ("the terms of the Artistic License 2.0", "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"),
    "CC-BY-3.0": ("Licensed under CC BY 3.0", "under a Creative Commons Attribution 3.0", "under the Creative Commons Attribution 3.0"),
    "CC-BY-SA-3.0": (
        "Licensed under CC BY-SA 3.0",
        "under a Creative Commons Attribution-ShareAlike 3.0",
        "under the Creative Commons Attribution-ShareAlike 3.0",
        "under the Creative Commons Attribution-Share Alike 3.0",
    ),
}

NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "GPL-2.0": ("GNU General Public License v2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPLv2", "GPLv2 license"),
    "GPL-3.0": ("GNU General Public License v3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3", "GPLv3 license"),
    "LGPL-2.1": ("GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License v3", "GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License v3", "GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}

PHRASES = ("licensed under the", "released under the", "distributed under the", "available under the", "the terms of the")

NOTICES = tuple(
    dict.fromkeys(
        [(license_id, passage) for license_id, passages in PASSAGES.items() for passage in passages]
        + [(license_id, f"{phrase} {name}") for license_id, names in NAMES.items() for name in names for phrase in PHRASES]
    )
)
