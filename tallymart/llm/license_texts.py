"""Licences recognised by the scanner, and labelled paragraphs generated from their text."""

import random
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

PROPRIETARY, UNKNOWN = "proprietary", "unknown"


class License(NamedTuple):
    """A licence's identifier, family, common names and excerpts from its standard text."""

    identifier: str
    family: str
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _gnu_licenses(code: str, title: str, *versions: str) -> Iterator[License]:
    family = code.lower()
    notice = f"You should have received a copy of the {title} along with this program."
    yield License(code, family, (title, f"GNU {code}", f"{code} license"), (notice,))
    for version in versions:
        short_version = version.removesuffix(".0")
        grant = (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {title} as published by the Free Software Foundation, either version "
            f"{short_version} of the License, or (at your option) any later version."
        )
        names = (
            f"{title}, version {short_version}",
            f"{title} v{version}",
            f"{code}v{short_version}",
        )
        yield License(
            f"{code}-{version}", family, (*names, f"{code}-{version}"), (grant,)
        )


def _creative_commons_licenses(code: str, title: str, family: str) -> Iterator[License]:
    url = f"creativecommons.org/licenses/{code.lower()}"
    names = f"CC {code}", f"Creative Commons {title}", url
    yield License(f"CC-{code}", family, names)
    for version in ("3.0", "4.0"):
        yield License(
            f"CC-{code}-{version}", family, tuple(f"{n} {version}" for n in names)
        )


# The notices are the opening words of each licence's public text or recommended file header.
LICENSES = (
    License(
        "MIT",
        "mit",
        ("MIT License", "MIT licensed", "License: MIT", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    License(
        "ISC",
        "mit",
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    License("Apache", "apache", ("Apache License", "Apache Software License")),
    License(
        "Apache-2.0",
        "apache",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    License(
        "BSD",
        "bsd",
        ("BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    License("BSD-2-Clause", "bsd", ("BSD-2-Clause", "2-Clause BSD License")),
    License(
        "BSD-3-Clause",
        "bsd",
        ("BSD-3-Clause", "3-Clause BSD License"),
        (
            "Neither the name of the copyright holder nor the names of its contributors may be "
            "used to endorse or promote products derived from this software",
        ),
    ),
    License("MPL", "mpl", ("Mozilla Public License", "MPL license")),
    License(
        "MPL-2.0",
        "mpl",
        (
            "Mozilla Public License 2.0",
            "Mozilla Public License, Version 2.0",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    *_gnu_licenses("GPL", "GNU General Public License", "2.0", "3.0"),
    *_gnu_licenses("LGPL", "GNU Lesser General Public License", "2.1", "3.0"),
    *_gnu_licenses("AGPL", "GNU Affero General Public License", "3.0"),
    *_creative_commons_licenses("BY", "Attribution", "cc-by"),
    *_creative_commons_licenses("BY-SA", "Attribution-ShareAlike", "cc-by-sa"),
    *_creative_commons_licenses("BY-ND", "Attribution-NoDerivatives", "cc-by-nd"),
    *_creative_commons_licenses("BY-NC", "Attribution-NonCommercial", "cc-by-nc"),
    *_creative_commons_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "cc-by-nc"
    ),
    *_creative_commons_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "cc-by-nc"
    ),
    License(
        "CC0-1.0",
        "public-domain",
        (
            "CC0",
            "CC0 1.0 Universal",
            "Creative Commons Zero",
            "Public Domain Dedication",
        ),
        (
            "To the extent possible under law, the author has waived all copyright and related or "
            "neighboring rights to this work.",
        ),
    ),
    License(
        "Unlicense",
        "public-domain",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "Proprietary",
        PROPRIETARY,
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "Tous droits réservés.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
)

# Stop words. An n-gram made up entirely of these is not used as a feature.
FUNCTION_WORDS = "a an and are as at be by for from in is it los of on or that the this to was with".split()

# The sentences and names below are synthetic training data for the classifier.
_GRANTS = (
    "{}",
    "Licensed under the {}.",
    "Released under the {}.",
    "Our photographs are offered to everyone on {} conditions.",
    "This work is licensed under {}.",
    "Distributed under the terms of the {}; see the file COPYING.",
    "Copyright 2019 Example Ltd. All rights reserved. Use of this code is governed by the {}.",
    "Feel free to fork the repository, which uses the {}.",
    "Except where otherwise noted, text is available under the {} license.",
    "You may share and adapt this article as the {} permits.",
    "SPDX-License-Identifier: {}",
    "Data set and documentation: {}, since March 2021.",
)
_CONTEXT_TEMPLATES = (
    "{}",
    "Copyright (c) 2020 Example Ltd. {}",
    "{} Write to us if you have any questions.",
    "Printed in 1998 by the Example Press. {} Second edition.",
    "Thanks for reading this far. {} Back to the top of the page.",
    "© 2012 The Authors. {}",
    "Home | About | Contact | {}",
    "{} The river rose by 3 feet during the night, and the road was closed.",
)
_MENTIONS = (
    "{}",
    "They talked about {} over lunch.",
    "The report on {} was released under pressure in version 2 of the plan.",
    "Nobody here knows much about {}, except perhaps the general.",
    "You may find {} in this work, and use a copy of the program for 4 days.",
    "{} is the subject of chapter 3, with its terms and conditions.",
    "Our software team wrote a free article on {}.",
    "Is {} available to the public without a fee?",
)
_HARD_NEGATIVES = (
    "MIT",
    "the MIT campus",
    "Kaffee mit Milch",
    "the Apache helicopter",
    "Apache Spark",
    "the BSD kernel",
    "GNU tools",
    "the gnu and the zebra",
    "the general public",
    "Mozilla",
    "the lesser evil",
    "a fishing license",
    "a license plate",
    "a nurse licensed under state law",
    "the House of Commons",
    "creative writing",
    "a 250 cc engine",
    "Charlotte, NC",
    "attribution of blame",
    "a reserved table",
    "all human rights",
    "a domain name",
    "a permission slip",
    "a relative clause",
    "the source code",
    "copyright law",
    "Web 2.0",
    "Industry 4.0",
    "the weather",
    "",
)
_HOLDOUT_INTERVAL = 4


def _fill_templates(
    sentence_templates: tuple[str, ...], values: tuple[str, ...], family: str
) -> Iterator[dict]:
    """Yield a labelled paragraph for each combination of template and value.

    Most include distractor sentences, so that unrelated text doesn't count against a licence.
    """
    for (template_number, template), value in product(
        enumerate(sentence_templates, 1), values
    ):
        sentence = template.format(value)
        rng = random.Random(sentence)
        distractors = [
            rng.choice(_MENTIONS).format(rng.choice(_HARD_NEGATIVES)) for _ in range(4)
        ]
        sentences = [sentence, *distractors[: rng.randint(0, len(distractors))]]
        rng.shuffle(sentences)
        held_out = template_number % _HOLDOUT_INTERVAL == 0
        yield {"paragraph": " ".join(sentences), "family": family, "held_out": held_out}


def labelled_paragraphs() -> Iterator[dict]:
    """Yield every name and notice in several templates, holding out each fourth template entirely."""
    for license_info in LICENSES:
        yield from _fill_templates(_GRANTS, license_info.names, license_info.family)
        yield from _fill_templates(
            _CONTEXT_TEMPLATES, license_info.notices, license_info.family
        )
    yield from _fill_templates(_MENTIONS, _HARD_NEGATIVES, UNKNOWN)
    yield from _fill_templates(
        _GRANTS, ("Example Corp agreement", "house rules", "terms"), UNKNOWN
    )
    yield from _fill_templates(_CONTEXT_TEMPLATES, ("", "It rained all day."), UNKNOWN)


def templates() -> Iterator[dict]:
    """Yield every licence name and notice as reference text to match paragraphs against."""
    for license_info in LICENSES:
        for text in (*license_info.names, *license_info.notices):
            yield {
                "paragraph": text,
                "family": license_info.family,
                "license_id": license_info.identifier,
            }
