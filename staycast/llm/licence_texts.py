"""Common licence names and notice templates, used to train the classifier and confirm its predictions."""

from dataclasses import dataclass

# Sentence templates with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Licensed under {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "Text is available under the {}",
)


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family's common names, SPDX identifiers and well-known sentences from its standard notice."""

    names: tuple[str, ...]
    identifiers: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()

    @property
    def templates(self) -> list[str]:
        formatted_notices = [
            template.format(name)
            for name in self.names
            for template in NOTICE_TEMPLATES
        ]
        return [
            *formatted_notices,
            *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in self.identifiers),
            *self.notices,
        ]


def _build_gnu_family(
    full_name: str, short_name: str, versions: tuple[str, ...]
) -> LicenceFamily:
    return LicenceFamily(
        (
            f"GNU {full_name}",
            f"GNU {short_name}",
            f"{short_name} License",
            *(f"{short_name}v{version[0]}" for version in versions),
        ),
        tuple(f"{short_name}-{version}" for version in versions),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            f" GNU {full_name} as published by the Free Software Foundation",
        ),
    )


def _build_creative_commons_family(full_name: str, short_name: str) -> LicenceFamily:
    suffixes = ("4.0", "3.0", "License")
    return LicenceFamily(
        tuple(
            f"{name} {suffix}"
            for name in (f"CC {short_name}", f"Creative Commons {full_name}")
            for suffix in suffixes
        ),
        (f"CC-{short_name}-4.0",),
        (f"creativecommons.org/licenses/{short_name}/4.0/",),
    )


FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "Expat License"),
        ("MIT",),
        (
            "Licensed under MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0 License",
            "Apache Software License",
        ),
        ("Apache-2.0",),
        ("Licensed under Apache 2.0", "www.apache.org/licenses/LICENSE-2.0"),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "GPL": _build_gnu_family("General Public License", "GPL", ("2.0", "3.0")),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL", ("2.1", "3.0")),
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL", ("3.0",)),
    "CC-BY": _build_creative_commons_family("Attribution", "BY"),
    "CC-BY-SA": _build_creative_commons_family("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-NC": _build_creative_commons_family("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-ND": _build_creative_commons_family("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "CC0 License"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        ("proprietary license",),
        notices=(
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying is strictly prohibited",
        ),
    ),
}

# Synthetic examples of the unknown class: licences outside the listed families, and prose with similar vocabulary.
UNLISTED_NAMES = (
    "Example License",
    "Example Public License, Version 2.0",
    "Example Software License 1.0",
    "Example Free Documentation License",
    "Example Attribution License 4.0",
    "license of the publisher",
)
HARD_NEGATIVES = (
    "You need a license to drive in public.",
    "The general public is free to use the commons.",
    "All seats are reserved, and the rights of passengers are met.",
    "Version 2.0 of this software was released under a new name.",
    "A team at MIT published this work on the Apache web server.",
    "The program runs on GNU and BSD systems and in the Mozilla browser.",
    "Permission to copy the documentation was granted by the foundation.",
)
