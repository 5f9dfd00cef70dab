"""Notice and full-text templates for detecting common licenses, labelled by SPDX id."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
    "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction"
)
_MIT_RIGHTS = (
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
    "is furnished to do so"
)
_MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
    "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)

_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
    "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL "
    "THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
    "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE."
)

_UNLICENSE = "This is free and unencumbered software released into the public domain"
_UNLICENSE_TERMS = (
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
    "either in source code form or as a compiled binary, for any purpose, commercial or "
    "non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author "
    "or authors of this software dedicate any and all copyright interest in the software to the "
    "public domain. We make this dedication for the benefit of the public at large and to the "
    "detriment of our heirs and successors. We intend this dedication to be an overt act of "
    "relinquishment in perpetuity of all present and future rights to this software under "
    "copyright law."
)
_UNLICENSE_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES "
    "OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
    "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more "
    "information, please refer to <https://unlicense.org/>"
)


def _build_bsd_text(*clauses: str) -> tuple[str, str, str]:
    numbered_clauses = " ".join(
        f"{number}. {clause}" for number, clause in enumerate(clauses, 1)
    )
    return f"{_BSD}:", numbered_clauses, _BSD_DISCLAIMER


# Full license texts as (preamble, conditions, disclaimer).
_TEXTS = {
    "BSD-1-Clause": _build_bsd_text(_BSD_SOURCE),
    "BSD-2-Clause": _build_bsd_text(_BSD_SOURCE, _BSD_BINARY),
    "BSD-3-Clause": _build_bsd_text(_BSD_SOURCE, _BSD_BINARY, _BSD_ENDORSEMENT),
    "BSD-4-Clause": _build_bsd_text(
        _BSD_SOURCE, _BSD_BINARY, _BSD_ADVERTISING, _BSD_ENDORSEMENT
    ),
    "MIT": (
        f"{_MIT}, {_MIT_RIGHTS}, subject to the following conditions:",
        _MIT_CONDITION,
        _MIT_DISCLAIMER,
    ),
    "ISC": (f"{_ISC},", _ISC_CONDITION, _ISC_DISCLAIMER),
    "Unlicense": (f"{_UNLICENSE}.", _UNLICENSE_TERMS, _UNLICENSE_DISCLAIMER),
}

_NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", _MIT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", f"{_BSD}: {_BSD_ENDORSEMENT}"),
    ("ISC", _ISC),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        (spdx, f"GNU {name}, version {version}")
        for spdx, (name, version) in _GNU.items()
    ),
    *(
        (
            spdx,
            f"GNU {name} as published by the Free Software Foundation, either version {version}",
        )
        for spdx, (name, version) in _GNU.items()
    ),
]

TEMPLATES = (
    *_NOTICES,
    # A license may be quoted in full, without its disclaimer, or as its conditions only.
    *(
        (spdx, " ".join(excerpt))
        for spdx, sections in _TEXTS.items()
        for excerpt in (sections, sections[:2], sections[1:2])
    ),
    ("MIT-0", f"{_MIT}, {_MIT_RIGHTS}. {_MIT_DISCLAIMER}"),
    ("0BSD", f"{_ISC}. {_ISC_DISCLAIMER}"),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_NOTICES) | _TEXTS),
    # All BSD licenses share a preamble, so the preamble alone does not identify the variant.
    ("LicenseRef-BSD-Style", _BSD),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
