"""Common license notices used as templates for license detection."""

# (license name, notice text) pairs. Names are SPDX identifiers where available.
NOTICES = (
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    (
        "AGPL-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    *(
        (f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0")
        for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    ),
    (
        "CC-BY-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        (f"GPL-{version}.0", notice)
        for version in (2, 3)
        for notice in (
            f"licensed under the GNU General Public License, version {version}",
            "under the terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
        )
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "LGPL",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation",
    ),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("Proprietary", "All rights reserved"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        (name, f"SPDX-License-Identifier: {name}")
        for name in "AGPL-3.0 Apache-2.0 BSD GPL-2.0 GPL-3.0 LGPL MIT MPL-2.0".split()
    ),
)
