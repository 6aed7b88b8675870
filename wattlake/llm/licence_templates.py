"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """The standard text of a licence notice, and the ``key_phrases`` from it that are required for a match.

    A template without key phrases must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Generic phrases that identify a licence family anywhere in a document.
BASE_PHRASES = (
    LicenceTemplate("cc-by", "cc by"),
    LicenceTemplate("gpl", "general public license"),
    LicenceTemplate("reserved", "all rights reserved"),
)

# Standard notices for common public licences.
NOTICE_TEMPLATES = (
    LicenceTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("Redistribution and use", "binary forms"),
    ),
    LicenceTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenceTemplate(
        "cc-by-nc",
        "a Creative Commons Attribution-NonCommercial License",
        ("Attribution-NonCommercial",),
    ),
    LicenceTemplate("cc-by-nd", "Licensed under CC BY-ND 4.0", ("CC BY-ND",)),
    LicenceTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenceTemplate(
        "cc-by-sa",
        "a Creative Commons Attribution-ShareAlike License",
        ("Attribution-ShareAlike",),
    ),
    LicenceTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    LicenceTemplate(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General", "version 2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General", "version 3"),
    ),
    LicenceTemplate(
        "gpl-2.0",
        "the GNU General Public License as published by the Free Software Foundation; either version 2",
        ("GNU General", "version 2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "the GNU General Public License as published by the Free Software Foundation, either version 3",
        ("GNU General", "version 3"),
    ),
    LicenceTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenceTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted, free of charge", "person obtaining a copy"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
