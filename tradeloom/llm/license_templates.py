"""Matching templates for common licenses: standard notices and short license statements."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "copyleft",
    "permissive",
    "public_domain",
)


class Template(NamedTuple):
    """A license text variant. A match must contain the ``required`` keywords, which rule out similar licenses."""

    license: str
    category: str
    required: str
    text: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} Public License as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

_GNU = (
    ("GPL-2.0", "GNU General", "2"),
    ("GPL-3.0", "GNU General", "3"),
    ("LGPL-2.1", "GNU Lesser General", "2.1"),
    ("LGPL-3.0", "GNU Lesser General", "3"),
    ("AGPL-3.0", "GNU Affero General", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "proprietary"),
)

TEMPLATES = (
    Template("MIT", "permissive", "sublicense", _MIT),
    Template("MIT", "permissive", "MIT License", "Released under the MIT License"),
    Template("ISC", "permissive", "fee granted", _ISC),
    Template("BSD-2-Clause", "permissive", "redistributions", _BSD),
    Template(
        "BSD-3-Clause",
        "permissive",
        "redistributions endorse",
        _BSD + _BSD_THIRD_CLAUSE,
    ),
    Template("Apache-2.0", "permissive", "Apache 2", _APACHE),
    Template(
        "Apache-2.0",
        "permissive",
        "Apache 2",
        "Licensed under the Apache License, Version 2.0",
    ),
    Template("MPL-2.0", "copyleft", "Mozilla 2", _MOZILLA),
    Template("Unlicense", "public_domain", "unencumbered", _UNLICENSE),
    Template(
        "CC0-1.0", "public_domain", "CC0", "CC0 1.0 Universal Public Domain Dedication"
    ),
    Template(
        "All-Rights-Reserved",
        "proprietary",
        "all rights reserved",
        "All rights reserved",
    ),
    *(
        Template(
            license_id,
            "copyleft",
            f"{name} {version}",
            notice.format(name=name, version=version),
        )
        for license_id, name, version in _GNU
        for notice in (
            _GNU_NOTICE,
            "This work is licensed under the {name} Public License, version {version}",
        )
    ),
    *(
        Template(f"CC-{code}-4.0", category, f"{required} 4", notice)
        for code, terms, category in _CREATIVE_COMMONS
        for required, notice in (
            (f"CC {code}", f"Licensed under CC {code} 4.0"),
            (
                terms,
                f"This work is licensed under a Creative Commons {terms} 4.0 International License",
            ),
        )
    ),
)
