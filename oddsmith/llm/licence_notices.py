"""Common licence declarations, grouped by licence family: short statements and standard notices."""

# This asserts copyright but sets no terms, so any accompanying licence takes precedence.
ALL_RIGHTS_RESERVED = "All rights reserved."

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _creative_commons_notices(*codes: str) -> tuple[str, ...]:
    notices = []
    for code in codes:
        name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        notices += [
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"Text is available under the Creative Commons {name} License.",
            f"https://creativecommons.org/licenses/{code.lower()}/4.0/",
        ]
    return tuple(notices)


NOTICES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Distributed under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": _creative_commons_notices("BY"),
    "CC-BY-NC": _creative_commons_notices("BY-NC", "BY-NC-ND", "BY-NC-SA"),
    "CC-BY-ND": _creative_commons_notices("BY-ND"),
    "CC-BY-SA": _creative_commons_notices("BY-SA"),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU GPL version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        ALL_RIGHTS_RESERVED,
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Words that are interchangeable in a notice without changing its licence family.
SYNONYMS = (
    ("licensed", "released", "distributed", "published", "available", "provided"),
    ("license", "licence"),
    ("work", "program", "library", "software", "file", "text", "content"),
    ("2", "3", "4"),
)

# A negation just before a grant word negates the licence. "t" is the last token of contractions such as "isn't".
NEGATIONS = ("not", "never", "no longer", "neither", "nor", "t")
GRANT_WORDS = ("licensed", "covered", "governed", "subject", "dedicated", "under")

# Sentences that resemble licence notices but belong to none of the families.
HARD_NEGATIVES = (
    "All seats are reserved for members.",
    "Apache is a web server, and version 2.0 was released long ago.",
    "Human rights apply to all.",
    "Licensed under the terms of the agreement with the publisher.",
    "Permission is granted to park here free of charge.",
    "Released under the Example Public License, version 1.0.",
    "SPDX-License-Identifier: LicenseRef-Example",
    "The driving license was issued under the old law.",
    "The general public may use the library.",
    "The prisoner was released under supervision.",
    "They studied at MIT and work in the public sector.",
    "This work is published under a pen name.",
)
