"""Templates for detecting common licenses: standard notices and opening grant clauses, keyed by SPDX id."""

from __future__ import annotations

_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "BSD-3-Clause": [
        "names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted"
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "LicenseRef-Proprietary": ["All rights reserved"],
    **{
        spdx_id: [
            f"GNU {variant} Public License, version {version}",
            f"GNU {variant} Public License as published by the Free Software Foundation, either version {version}",
        ]
        for spdx_id, (variant, version) in _GNU.items()
    },
    **{
        f"CC-{terms}-4.0": [f"CC {terms} 4.0", f"Creative Commons {full_name} 4.0"]
        for terms, full_name in _CREATIVE_COMMONS.items()
    },
}
