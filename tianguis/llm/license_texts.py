"""Templates for detecting common licences: their names, one-line notices and standard paragraphs."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies the licence ``label``. ``mention`` is true if the text is only the licence's name."""

    label: str
    text: str
    mention: bool = False


MENTIONS = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

# Licence names used in one-line notices, and the grant phrases that precede them.
LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": ["Apache License"],
    "bsd": ["BSD License"],
    "gpl": ["GNU General Public License", "GNU GPL"],
    "isc": ["ISC License"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License"],
}
GRANT_PHRASES = ["licensed under the", "released under the", "distributed under the"]

SPDX_IDS = {
    "agpl": "AGPL",
    "apache": "Apache-2.0",
    "bsd": "BSD",
    "cc0": "CC0-1.0",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL-2.0",
    "unlicense": "Unlicense",
}

CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as
    published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version."""

# The grant paragraph or standard file header of each licence.
LICENSE_PARAGRAPHS = {
    "agpl": GNU_HEADER.format(LICENSE_NAMES["agpl"][0]),
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution.""",
    "gpl": GNU_HEADER.format(LICENSE_NAMES["gpl"][0]),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl": GNU_HEADER.format(LICENSE_NAMES["lgpl"][0]),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

TEMPLATES = (
    *(LicenseTemplate(label, name, mention=True) for label, name in MENTIONS.items()),
    *(
        LicenseTemplate(label, f"{grant} {name}")
        for label, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_PHRASES
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {name}")
        for label, name in SPDX_IDS.items()
    ),
    *(
        LicenseTemplate(label, f"Creative Commons {name}")
        for label, name in CREATIVE_COMMONS.items()
    ),
    *(
        LicenseTemplate(label, f"{label} {version}")
        for label in CREATIVE_COMMONS
        for version in CREATIVE_COMMONS_VERSIONS
    ),
    *(LicenseTemplate(label, text) for label, text in LICENSE_PARAGRAPHS.items()),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
