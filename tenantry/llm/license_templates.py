"""Notice templates for common licences."""

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as"
    " published by the Free Software Foundation, either version {version} of the License, or (at your option) any"
    " later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
    " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for"
    " more details."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without'
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions: The above copyright notice and this permission notice shall be included in all copies or"
    ' substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS'
    " OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"
    " AND NONINFRINGEMENT."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
    " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
    " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
    ' an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for'
    " the specific language governing permissions and limitations under the License."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
    " not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
    " publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,"
    " for any purpose, commercial or non-commercial, and by any means."
)


def _build_gnu_notices(name: str, version: str) -> list[str]:
    return [
        f"Licensed under the {name}, version {version}.",
        _GNU_NOTICE.format(name=name, version=version),
    ]


def _build_creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        f"Licensed under a Creative Commons {name} 4.0 International License.",
    ]


# Maps each SPDX identifier to its usual one-line statement and the licence's published notice.
_LICENSE_NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", _MIT],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD} {_NO_ENDORSEMENT}",
    ],
    "ISC": ["Licensed under the ISC License.", _ISC],
    "MPL-2.0": ["Licensed under the Mozilla Public License 2.0.", _MOZILLA],
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3"),
    "LGPL-2.1": _build_gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_notices("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_notices("GNU Affero General Public License", "3"),
    "Unlicense": ["Released under the Unlicense.", _UNLICENSE],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
}

# A bare "All rights reserved" notice. It often accompanies an open licence, which then takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = {
    **{
        name: [*notices, f"SPDX-License-Identifier: {name}"]
        for name, notices in _LICENSE_NOTICES.items()
    },
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
}
