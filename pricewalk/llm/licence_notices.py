"""Licence notice texts used to train the licence classifier."""

UNKNOWN = "unknown"

# Common phrases that grant a licence by name.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Content is available under {}.",
    "Use of this source code is governed by {}.",
)

# Licence names by family. The unknown class holds names outside the supported families.
_LICENCE_NAMES = {
    "MIT": ("the MIT License", "the Expat License"),
    "ISC": ("the ISC License",),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ),
    "MPL": ("the Mozilla Public License, v. 2.0", "the MPL 2.0"),
    "EPL": ("the Eclipse Public License 2.0", "the EPL 2.0"),
    "GPL": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPLv3"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
    UNKNOWN: (
        "the Artistic License, Version 2.0",
        "the Boost Software License, Version 1.0",
        "the European Union Public License",
        "the Open Government Licence 3.0",
        "a separate agreement",
        "the same license",
    ),
}

# SPDX identifiers by family.
_SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "Apache": ("Apache-2.0",),
    "MPL": ("MPL-2.0",),
    "EPL": ("EPL-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "public-domain": ("CC0-1.0", "Unlicense"),
    UNKNOWN: ("Zlib", "Artistic-2.0"),
}

# The notice recommended by the GNU licences; only the licence name varies.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {}"
    " as published by the Free Software Foundation, either version 3 of the License, or (at your"
    " option) any later version."
)

# Opening paragraphs of the licence texts. The unknown class holds hard negatives that grant no licence.
_PARAGRAPHS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the"
        " Eclipse Public License 2.0 which is available at",
    ),
    "GPL": (_GNU_NOTICE.format("the GNU General Public License"),),
    "LGPL": (_GNU_NOTICE.format("the GNU Lesser General Public License"),),
    "AGPL": (_GNU_NOTICE.format("the GNU Affero General Public License"),),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License, Version 1.3 or any later version published by the"
        " Free Software Foundation.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or"
        " neighboring rights to this work.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
    UNKNOWN: (
        "She studied at MIT before she got her pilot's license.",
        "The Apache helicopter was released from service, and version 2.0 of the plan followed.",
        "The museum is open to the general public, free of charge.",
        "All seats are reserved, and civil rights groups have asked for permission to attend.",
        "The restaurant is licensed to sell wine under state law.",
        "Which license should I choose for my software?",
        "The gnu is an antelope that grazes on the commons.",
        "The prisoner was released under the terms of the treaty.",
        "The domain is available, and the source code of this work is public.",
    ),
}


def standard_notices() -> list[tuple[str, str]]:
    """Return the built-in training examples as ``(family, paragraph)`` pairs."""
    notice_sources = (
        (_LICENCE_NAMES, _GRANT_TEMPLATES),
        (_SPDX_IDENTIFIERS, ("SPDX-License-Identifier: {}",)),
        (_PARAGRAPHS, ("{}",)),
    )
    return [
        (family, template.format(text))
        for texts_by_family, templates in notice_sources
        for family in texts_by_family
        for text in texts_by_family[family]
        for template in templates
    ]
