"""Reference texts used to train the licence classifier and to confirm its predictions."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """The names used to cite a licence family, and passages from its standard texts.

    ``fallbacks`` are passages that count only if no other licence is granted alongside them.
    """

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()
    fallbacks: tuple[str, ...] = ()


_GNU_GRANT_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published"
    " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)


def _build_gnu_family(title: str, acronym: str) -> LicenceFamily:
    names = (
        f"GNU {title}",
        f"GNU {acronym}",
        acronym,
        f"{acronym}v2",
        f"{acronym}v3",
        f"{acronym}-3.0-or-later",
    )
    return LicenceFamily(names, (_GNU_GRANT_TEMPLATE.format(f"GNU {title}"),))


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    templates = (
        "CC {1}",
        "CC-{1}-4.0",
        "Creative Commons {0}",
        "Creative Commons {0} 4.0 International License",
    )
    return LicenceFamily(
        tuple(
            template.format(*variant)
            for variant in variants
            for template in (*templates, "CC {1} 3.0")
        )
    )


FAMILIES = {
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL"),
    "Apache": LicenceFamily(
        ("Apache License", "Apache-2.0", "Apache Software License"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
            " compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is"
            ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer.",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("Attribution", "BY")),
    "CC-BY-NC": _build_creative_commons_family(
        ("Attribution-NonCommercial", "BY-NC"),
        ("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
        ("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    ),
    "CC-BY-ND": _build_creative_commons_family(("Attribution-NoDerivatives", "BY-ND")),
    "CC-BY-SA": _build_creative_commons_family(("Attribution-ShareAlike", "BY-SA")),
    "GPL": _build_gnu_family("General Public License", "GPL"),
    "ISC": LicenceFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted",
        ),
    ),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL"),
    "MIT": LicenceFamily(
        ("MIT License", "MIT", "MIT-style license", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software.",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenceFamily(
        ("proprietary license", "commercial license agreement"),
        (
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ),
        ("All rights reserved.",),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Templates for notices that cite a single licence.
CITATION_TEMPLATES = (
    "{}",
    "Available under a {}.",
    "Copyright (c) 2020 the authors. Distributed under the {}; see the LICENSE file for details.",
    "Except where otherwise noted, content on this site is published under {}.",
    "License: {}",
    "Licensed under the {}, version 2.",
    "Released under the {}.",
    "SPDX-License-Identifier: {}",
    "This project is made available under the terms of the {}, version 3.0.",
    "This work is licensed under {} 4.0.",
    "Use of this source code is governed by the {}.",
)
# Templates for dual-licence notices.
MULTI_LICENCE_TEMPLATES = (
    "Dual-licensed under {} and {}.",
    "SPDX-License-Identifier: {} OR {}",
    "You may use it under either the {} or the {}.",
)
# Copyright lines that can precede a notice.
COPYRIGHT_PREFIXES = (
    "",
    "Copyright (c) 2020 the authors. ",
    "Copyright 2015 Example Inc. All rights reserved. ",
)

# Java regexes matching a phrase that grants a licence, and a clause that negates a grant.
GRANT_PATTERN = (
    r"(?i)\blicen[cs]e[ds]?\b|\bterms\W+of\b|\b(covered|governed)\W+by\b"
    r"|\b(available|distributed|domain|it|offered|provided|published|released|shared)\W+under\b"
)
NEGATION_PATTERN = (
    r"(?i)(\bnot|\bnever|\bno\W+longer|n['’]t)\W+((be|been|yet|\w+ly)\W+)?"
    r"((available|distributed|licen[cs]ed|offered|published|released)\W+under|(covered|governed)\W+by)\b"
    r"((?!\bbut\b)[^.,;!?]|\.(?=\d)){0,120}"
)

# Negative examples: licences outside FAMILIES, and ordinary sentences that share vocabulary with licence notices.
OTHER_LICENCES = (
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License",
    "Open Font License",
    "zlib",
)
NEGATIVE_EXAMPLES = (
    "A driving license is required by law.",
    "All seats are reserved for members of the general public.",
    "Creative work is rare in the House of Commons.",
    "Human rights apply to any person without restriction.",
    "Permission to use the hall was granted free of charge.",
    "Please cc me when you distribute a copy of this file.",
    "She studied at MIT and wrote software for the GNU project.",
    "The Apache web server, version 2.4, was released for BSD systems.",
    "The domain is not public, and its source code is confidential.",
    "The following conditions are met in all of these forms.",
)
# Templates in which a licence's short name refers to something else.
NEGATIVE_MENTION_TEMPLATES = (
    "{} rose by two percent in early trading.",
    "Connect pin {} to the ground of the board.",
    "El precio del {} ha subido otra vez.",
    "We met the team from {} at the conference.",
)
