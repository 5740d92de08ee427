"""Training data for the licence classifier: templates for each family, and hard negatives."""

import random
import re
from collections.abc import Iterator, Sequence
from itertools import cycle, islice, product

UNKNOWN = "unknown"

# Phrases that precede the licence name in a licence grant.
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "modify it under",
    "is governed by",
    "subject to",
    "license:",
    "license-identifier:",
)

# Sentence templates using the grant phrases. The holdout set is for calibration, never training.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is distributed under the terms of {}.",
    "Available under {}.",
    "Use of this source code is governed by {}.",
    "This file is subject to the terms and conditions of {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
HOLDOUT_GRANT_TEMPLATES = (
    "Unless noted otherwise, our pages are published under {}.",
    "Both parts are made available under {}, see the file for details.",
    "Code and manual remain subject to {}.",
)

# Licence names and aliases by family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "MIT", "the Expat License", "an MIT-style license"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License", "ISC"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPL-3.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPLv3",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "CC BY 4.0",
        "CC-BY-3.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC-BY-NC-SA-3.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0", "the Unlicense"),
    "proprietary": (),
}

# Standard notices and distinctive sentences from the full licence texts, by family.
NOTICE_TEMPLATES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as '
        "defined by Sections 1 through 9 of this document.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    "GPL": (
        "By contrast, the GNU General Public License is intended to guarantee your freedom",
        "The General Public License applies to the Free Software Foundation's software and to any "
        "other program whose authors commit to using it.",
        "The GNU General Public License is a free, copyleft license for software and other kinds "
        "of works.",
    ),
    "LGPL": (
        "This license, the Library General Public License, applies to some specially designated "
        "Free Software Foundation software, and to any other libraries whose authors decide to use "
        "it.",
        "This license, the Lesser General Public License, applies to some specially designated "
        "software packages--typically libraries--of the Free Software Foundation",
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below.",
    ),
    "AGPL": (
        "The GNU Affero General Public License is a free, copyleft license for software and other "
        "kinds of works, specifically designed to ensure cooperation with the community in the "
        "case of network server software.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without the prior written permission of "
        "the publisher.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Values for the grant templates that do not name a known family.
OTHER_LICENSE_NAMES = (
    "the Artistic License",
    "the Eclipse Public License, version 1.0",
    "the Open Font License",
    "a separate agreement",
    "state law",
    "a new name",
    "the general rules",
    "supervision",
    "the GNU Free Documentation License",
    "the Python Software Foundation License",
    "the Academic Free License",
    "the Microsoft Public License",
)
HOLDOUT_LICENSE_NAMES = (
    "the European Union Public License",
    "the Boost Software License",
    "the Open Database License",
    "the Common Development and Distribution License",
    "a pen name",
)

# Sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "She studied physics at MIT.",
    "Er kam mit dem Zug und mit der Post.",
    "The site runs on an Apache server, version 2.4.",
    "The BSD kernel and the GNU tools were ported later.",
    "His fishing license was suspended.",
    "The general public was not admitted.",
    "Version 2.0 was released last year.",
    "All seats are reserved.",
    "They fought for equal rights for all.",
    "The House of Commons debated the creative industries.",
    "The attribution of this work is disputed.",
    "Permission was granted to use the hall free of charge.",
    "The domain of this function is public knowledge.",
    "This project is part of an international program.",
)


def build_name_pattern(family: str) -> str:
    """Build a regex that matches a family's lower-cased licence names, regardless of version."""

    def name_to_pattern(name: str) -> str:
        words = re.findall("[a-z]+0?", re.sub(r"^the |,.*|v\d", "", name.lower()))
        return r"[^\p{L}]+".join(words)

    patterns = sorted(set(map(name_to_pattern, LICENSE_NAMES[family])))
    return rf"(?:{'|'.join(patterns)})(?:v\d|\b)(?![- ](?:sa|nc|nd)\b)"


def examples(
    background: Sequence[str], per_family: int, seed: int, holdout: bool = False
) -> Iterator[tuple[str, str]]:
    """Yield labelled ``(family, paragraph)`` examples.

    Templates are augmented with random word dropout, and about half are embedded in background
    text. ``holdout`` examples use separate templates and different unknown licence names.
    """
    rng = random.Random(seed)
    grant_templates = HOLDOUT_GRANT_TEMPLATES if holdout else GRANT_TEMPLATES

    def augment(sentences: Sequence[str], count: int) -> Iterator[str]:
        for sentence in islice(cycle(sentences), count):
            noisy_sentence = " ".join(
                word for word in sentence.split() if rng.random() > 0.05
            )
            add_context = background and rng.random() < 0.5
            context_words = rng.choice(background).split() if add_context else []
            insert_at = rng.randint(0, len(context_words))
            yield " ".join(
                [*context_words[:insert_at], noisy_sentence, *context_words[insert_at:]]
            )

    def render_grants(names: Sequence[str]) -> list[str]:
        return [
            template.format(name) for template, name in product(grant_templates, names)
        ]

    for family, names in LICENSE_NAMES.items():
        # Oversample the few long notices to balance the many one-line grants.
        notices = () if holdout else NOTICE_TEMPLATES.get(family, ()) * 4
        yield from (
            (family, text)
            for text in augment([*notices, *render_grants(names)], per_family)
        )
    for sentences in (
        [render_grants(HOLDOUT_LICENSE_NAMES)]
        if holdout
        else [HARD_NEGATIVES, render_grants(OTHER_LICENSE_NAMES)]
    ):
        yield from ((UNKNOWN, text) for text in augment(sentences, 2 * per_family))
    yield from ((UNKNOWN, paragraph) for paragraph in background)
