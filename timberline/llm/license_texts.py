"""What common licenses say of themselves: notices in works, file headers, and passages of the full texts.

A full text is known by its opening, which names the version, and by a passage of
its terms, so that it is found without its title too.
"""

from __future__ import annotations

#: Names as they stand after "licensed under".
_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Zlib", "the zlib License"),
    ("Unlicense", "the Unlicense"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-2-Clause", "the 2-Clause BSD License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Artistic-2.0", "the Artistic License 2.0"),
    *((f"GFDL-{v}", f"the GNU Free Documentation License, Version {v}") for v in ("1.2", "1.3")),
    *((f"MPL-{v}", f"the Mozilla Public License{mark} {v}") for v in ("1.1", "2.0") for mark in (", version", ", v.", "")),
    *((f"EPL-{v}", f"the Eclipse Public License{mark} {v}") for v in ("1.0", "2.0") for mark in (", version", " v", "")),
    *(
        (f"{short}-{v}", f"the GNU {name} License{mark}{v.removesuffix('.0')}")
        for short, name, versions in (
            ("GPL", "General Public", ("2.0", "3.0")),
            ("LGPL", "Lesser General Public", ("2.1", "3.0")),
            ("AGPL", "Affero General Public", ("3.0",)),
        )
        for v in versions
        for mark in (", version ", " v")
    ),
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} License as published"
    " by the Free Software Foundation, either version {2} of the License"
)

_PASSAGES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
        " accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    # All BSD licenses have the first sentence; what stands before the disclaimer tells them apart.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"),
    (
        "BSD-3-Clause",
        "may be used to endorse or promote products derived from this software without specific prior written permission."
        " THIS SOFTWARE IS PROVIDED BY THE",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        "License shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1"
        " through 9 of this document",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "MPL-2.0",
        "Covered Software means Source Code Form to which the initial Contributor has attached the notice in Exhibit A,"
        " the Executable Form of such Source Code Form, and Modifications of such Source Code Form",
    ),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    (
        "MPL-1.1",
        "Contributor Version means the combination of the Original Code, prior Modifications used by a Contributor, and"
        " the Modifications made by that particular Contributor",
    ),
    *((f"EPL-{v}", f"Eclipse Public License - v {v} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE") for v in ("1.0", "2.0")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    (
        "GPL-2.0",
        "means either the Program or any derivative work under copyright law: that is to say, a work containing the Program"
        " or a portion of it",
    ),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-1.0", "means either the Program or any work containing the Program or a portion of it, either verbatim or with modifications"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "0. Definitions. This License refers to version 3 of the GNU General Public License"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    (
        "LGPL-2.0",
        "party saying it may be distributed under the terms of this Library General Public License (also called this License)",
    ),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    (
        "LGPL-2.1",
        "This License Agreement applies to any software library or other program which contains a notice placed by the"
        " copyright holder or other authorized party saying it may be distributed under the terms of this Lesser General"
        " Public License",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "As used herein, this License refers to version 3 of the GNU Lesser General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", "0. Definitions. This License refers to version 3 of the GNU Affero General Public License"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    (
        "Artistic-1.0",
        "Package refers to the collection of files distributed by the Copyright Holder, and derivatives of that collection"
        " of files created through textual modification",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Creative Commons Corporation is not a law firm"),
    (
        "CC0-1.0",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all"
        " of Affirmer's Copyright and Related Rights",
    ),
]

#: License and notice.
NOTICES = [
    *((name, f"{verb} {said}") for name, said in _NAMES for verb in ("Licensed under", "Released under", "under the terms of")),
    *_PASSAGES,
    *(
        (name, _GNU_HEADER.format(what, said, version))
        for name, said, version in (
            ("GPL-1.0", "General Public", "1"),
            ("GPL-2.0", "General Public", "2"),
            ("GPL-3.0", "General Public", "3"),
            ("LGPL-2.0", "Library General Public", "2"),
            ("LGPL-2.1", "Lesser General Public", "2.1"),
            ("LGPL-3.0", "Lesser General Public", "3"),
            ("AGPL-3.0", "Affero General Public", "3"),
        )
        for what in ("This program", "This library")
    ),
    *(
        (f"CC-{short}-{v}", notice)
        for short, said in _CREATIVE_COMMONS.items()
        for v, area in (("3.0", "Unported"), ("4.0", "International"))
        for notice in (
            f"Licensed under CC {short} {v}",
            f"Released under CC {short} {v}",
            f"licensed under a Creative Commons {said} {v} {area} License",
            f"licensed under the Creative Commons {said} {v} {area} License",
            f"Creative Commons {said} {v} {area} Public License",
        )
    ),
]
