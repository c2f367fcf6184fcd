"""Templates for common licences, and synthetic labelled paragraphs generated from them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

UNKNOWN = "unknown"

# Names and aliases for each licence family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "AGPL", "AGPLv3"),
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "GPL": ("GNU General Public License", "GPL", "GPLv2", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "MIT": ("MIT License", "Expat License"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Standard notices that identify a family, whether or not its name also appears.
NOTICES = {
    "Apache": (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "No part of this publication may be reproduced without prior written permission",
        "Proprietary and confidential.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
    ),
    "public-domain": (
        "dedicated to the public domain",
        "released into the public domain",
    ),
}

_GRANT_TEMPLATES = (
    "{name}{version}",
    "Available under a {name}{version}.",
    "Content is made available under {name}{version} unless otherwise noted.",
    "Distributed under the terms of the {name}{version}.",
    "License: {name}{version}",
    "Licensed under the {name}{version}; you may not use this file except in compliance with the License.",
    "Licensed under {name}{version}.",
    "Published under {name}{version}.",
    "Released under the {name}{version}.",
    "SPDX-License-Identifier: {name}{version}",
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}{version}.",
    "This {work} is licensed under the {name}{version}.",
    "Use of this {work} is governed by the {name}{version} that can be found in the LICENSE file.",
)
_VERSIONS = (
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", version 2",
    ", version 3",
    " v2 or later",
)
_WORK_TYPES = (
    "article",
    "code",
    "document",
    "library",
    "page",
    "program",
    "project",
    "software",
    "work",
)
_OTHER_LICENSES = (
    "Acme Public License",
    "Boost Software License",
    "Eclipse Public License",
    "same terms",
    "old rules",
)
_HARD_NEGATIVES = (
    "All seats are reserved for members of the club.",
    "Apache trails lead through the public land.",
    "Attribution of the painting is still in doubt.",
    "Creative work is done on the commons by the river.",
    "Human rights belong to all people.",
    "Please cc the office by Monday.",
    "She studied software at MIT for 2 years.",
    "The domain was released for sale.",
    "The general public may use the library free of charge.",
    "The gnu is a lesser known animal.",
    "Version 2.0 of the Mozilla browser runs on BSD.",
    "You need a license and permission to fish here.",
)


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every template."""
    return [
        (family, text)
        for mapping in (NAMES, NOTICES)
        for family, texts in mapping.items()
        for text in texts
    ]


def generate_labelled_paragraphs(
    count: int = 3000, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``(family, paragraph)`` pairs: varied notices with distractor text, and hard negatives for ``unknown``."""
    rng = random.Random(seed)
    families = sorted(NAMES.keys() | NOTICES.keys())
    # An isolated fragment of a name or notice, such as "SA" or "Affero", does not declare a licence.
    template_texts = [text for _, text in templates()]
    noise_words = sorted(
        set(re.findall(r"\w+", " ".join([*_HARD_NEGATIVES, *template_texts])))
        - set(template_texts)
    )

    def render_grant(name: str) -> str:
        return rng.choice(_GRANT_TEMPLATES).format(
            name=name, version=rng.choice(_VERSIONS), work=rng.choice(_WORK_TYPES)
        )

    def sample_distractor() -> str:
        noise = " ".join(rng.choices(noise_words, k=rng.randint(1, 12)))
        return rng.choice(
            [rng.choice(_HARD_NEGATIVES), noise, noise, "Copyright (c) the authors."]
        )

    for _ in range(count):
        if rng.random() < 0.35:
            family, text = UNKNOWN, rng.choice(
                [
                    render_grant(rng.choice(_OTHER_LICENSES)),
                    sample_distractor(),
                    sample_distractor(),
                ]
            )
        else:
            family = rng.choice(families)
            text = rng.choice(
                [*map(render_grant, NAMES.get(family, ())), *NOTICES.get(family, ())]
            )
        parts = [
            text,
            *(sample_distractor() for _ in range(rng.choice([0, 0, 0, 1, 2]))),
        ]
        yield family, " ".join(rng.sample(parts, len(parts)))
