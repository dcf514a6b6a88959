"""Text templates for common licences by SPDX identifier: titles, standard notices and opening terms."""

from __future__ import annotations

from collections.abc import Iterator

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NOTICE_PREFIXES = ("", "This work is licensed under the ", "Released under the ")

_LICENSE_TITLES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        name: [f"{title}, version {version}"]
        for name, (title, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"Creative Commons {full_name} 4.0 International License",
        ]
        for code, full_name in _CREATIVE_COMMONS.items()
    },
}
_LICENSE_TERMS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"{_BSD_TERMS} {_BSD_ENDORSEMENT}",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-Proprietary": "All rights reserved.",
    **{
        name: _GNU_NOTICE.format(title=title, version=version)
        for name, (title, version) in _GNU_LICENSES.items()
    },
}


def _generate_templates() -> Iterator[tuple[str, str]]:
    yield from _LICENSE_TERMS.items()
    for name, titles in _LICENSE_TITLES.items():
        yield name, f"SPDX-License-Identifier: {name}"
        for title in titles:
            yield from ((name, prefix + title) for prefix in _NOTICE_PREFIXES)


TEMPLATES = tuple(_generate_templates())

# A notice starts on a line containing one of these keywords. Every template contains one near its start.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights reserved",
    "permission is hereby",
    "permission to use",
    "redistribution and use",
    "free software",
    "free and unencumbered",
    "source code form",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
)
