"""Reference data for the licence scanner: sentences from common licences and notices, and the rules that match them."""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule that detects a licence when the sentence identifiers in ``steps`` occur in sequence.

    An identifier ending in ``?`` matches zero or more times, e.g. one "All rights reserved" per copyright holder.
    """

    name: str
    license: str
    steps: str


# Maps each GNU licence to the name, version and date in its title.
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
}
# Templates for the grant sentence in GNU licence headers, for programs and for documents.
_PROGRAM_GRANTS = tuple(
    f"You can redistribute it and/or modify it under the terms of the {{name}} {wording}"
    for wording in (
        "version {version} as published by the Free Software Foundation",
        "as published by the Free Software Foundation, version {version} of the License",
        "as published by the Free Software Foundation, either version {version}, or (at your option) any later version",
        "as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version",
    )
)
_DOCUMENT_GRANTS = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {name}, Version "
    "{version} or any later version published by the Free Software Foundation",
)
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

# Maps each SPDX identifier to the licence's category and the aliases used for it in notices.
LICENSES: dict[str, tuple[str, tuple[str, ...]]] = {
    "Unlicense": ("public-domain", ()),
    "CC0-1.0": ("public-domain", ("CC0", "CC0 1.0 Universal", "Creative Commons Zero")),
    "MIT": ("permissive", ("Expat",)),
    "ISC": ("permissive", ()),
    "Zlib": ("permissive", ()),
    "NCSA": ("permissive", ("University of Illinois/NCSA Open Source",)),
    "HPND": ("permissive", ()),
    "PSF-2.0": ("permissive", ("Python Software Foundation License 2",)),
    "0BSD": ("permissive", ("Zero-Clause BSD",)),
    "BSD-2-Clause": ("permissive", ("2-Clause BSD", "Simplified BSD")),
    "BSD-3-Clause": ("permissive", ("3-Clause BSD", "New BSD", "Modified BSD")),
    "BSD-4-Clause": ("permissive", ("4-Clause BSD", "Original BSD")),
    "BSL-1.0": ("permissive", ("Boost Software License 1.0",)),
    "Apache-2.0": (
        "permissive",
        ("Apache License 2.0", 'Apache License 2.0 (the "License")'),
    ),
    "Artistic-1.0": ("weak-copyleft", ("Artistic License 1.0",)),
    "MPL-1.1": ("weak-copyleft", ("Mozilla Public License 1.1",)),
    "MPL-2.0": ("weak-copyleft", ("Mozilla Public License 2.0",)),
    "EPL-2.0": ("weak-copyleft", ("Eclipse Public License 2.0",)),
    **{
        spdx_id: (
            "weak-copyleft" if spdx_id.startswith("LGPL") else "copyleft",
            (f"{name} {version}", f"GNU {spdx_id}"),
        )
        for spdx_id, (name, version, _) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{variant}-{version}": (category, (f"Creative Commons {name} {version}",))
        for variant, (name, category) in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
    "LicenseRef-Proprietary": ("proprietary", ("proprietary",)),
}

# Known sentences by identifier, as worded in their licences. SOMEONE is a wildcard for a name of up to twelve words.
SENTENCES: dict[str, tuple[str, ...]] = {
    "rights-reserved": ("All rights reserved", "Copyright SOMEONE all rights reserved"),
    "no-copying": (
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in "
        "all copies or substantial portions of the Software",
    ),
    "mit-disclaimer": (
        'The software is provided "as is", without warranty of any kind, express or implied, including but not '
        "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    ),
    "ncsa-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal with the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    "boost-title": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "isc-grant": tuple(
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
        for conjunction in ("and/or", "and")
    ),
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "isc-disclaimer": (
        'The software is provided "as is" and the author disclaims all warranties with regard to this software '
        "including all implied warranties of merchantability and fitness",
    ),
    "hpnd-grant": (
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and "
        "without fee is hereby granted, provided that the above copyright notice appear in all copies and that both "
        "that copyright notice and this permission notice appear in supporting documentation, and that the name of "
        "SOMEONE not be used in advertising or publicity pertaining to distribution of the software without "
        "specific, written prior permission",
    ),
    "psf-parties": (
        'This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual or Organization '
        '("Licensee") accessing and otherwise using SOMEONE in source or binary form and its associated documentation',
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer listed in this license in the documentation and/or other materials provided with the "
        "distribution",
    ),
    "bsd-advertising": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement",
    ),
    "bsd-endorsement": tuple(
        f"{prefix} be used to endorse or promote products derived from this software without specific prior written "
        "permission"
        for prefix in (
            "Neither the name of SOMEONE nor the names of SOMEONE may",
            "Neither the names of SOMEONE nor the names of SOMEONE may",
            "The name of SOMEONE may not",
            "The names of SOMEONE may not",
        )
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    "zlib-origin": ("The origin of this software must not be misrepresented",),
    "unlicense-release": (
        "This is free and unencumbered software released into the public domain",
    ),
    "apache-foundation": (
        'SOMEONE licenses this file to you under the Apache License, Version 2.0 (the "License")',
    ),
    "apache-compliance": (
        "You may not use this file except in compliance with the License",
    ),
    "apache-title": ("Apache License, Version 2.0, January 2004",),
    "apache-terms": ("Terms and conditions for use, reproduction, and distribution",),
    "artistic-title": ('The "Artistic License"',),
    "artistic-intent": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package, while "
        "giving the users of the package the right to use and distribute the Package in a more-or-less customary "
        "fashion, plus the right to make reasonable modifications",
    ),
    "artistic-package": (
        '"Package" refers to the collection of files distributed by the Copyright Holder, and derivatives of that '
        "collection of files created through textual modification",
    ),
    "mpl-subject": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "mpl-contents": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License")',
    ),
    "cc-legal-code": ("Creative Commons Legal Code",),
    "cc0-title": ("CC0 1.0 Universal",),
    **{
        f"acceptance:CC-{variant}-4.0": (
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
            f'conditions of this Creative Commons {name} 4.0 International Public License ("Public License")',
        )
        for variant, (name, _) in _CREATIVE_COMMONS.items()
    },
    **{
        f"title:{spdx_id}": (f"{name} Version {version}, {date}",)
        for spdx_id, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        f"grant:{spdx_id}": tuple(
            grant.format(name=name, version=version)
            for grant in (
                _DOCUMENT_GRANTS if spdx_id.startswith("GFDL") else _PROGRAM_GRANTS
            )
        )
        for spdx_id, (name, version, _) in _GNU_LICENSES.items()
    },
    "gnu-verbatim": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is "
        "not allowed",
    ),
    "gnu-free": ("SOMEONE is free software",),
    "gnu-hope": (
        "SOMEONE is distributed in the hope that it will be useful, but without any warranty",
    ),
    **{
        f"notice:{spdx_id}": tuple(
            f"Licensed under {name}{suffix}"
            for name in (spdx_id, *aliases)
            for suffix in ("", " license", " or later")
        )
        for spdx_id, (_, aliases) in LICENSES.items()
    },
    **{
        f"tag:{spdx_id}": tuple(
            f"SPDX-License-Identifier: {spdx_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        )
        for spdx_id in LICENSES
    },
}

_BSD_BASE_CLAUSES = "rights-reserved? bsd-grant bsd-source bsd-binary"

# If several rules match starting at the same sentence, the first takes precedence. An "All rights reserved"
# directly before the full text of a licence is treated as part of that text.
RULES = (
    LicenseRule(
        "bsd-4-text",
        "BSD-4-Clause",
        f"{_BSD_BASE_CLAUSES} bsd-advertising bsd-endorsement",
    ),
    LicenseRule("bsd-3-text", "BSD-3-Clause", f"{_BSD_BASE_CLAUSES} bsd-endorsement"),
    LicenseRule("bsd-2-text", "BSD-2-Clause", _BSD_BASE_CLAUSES),
    LicenseRule(
        "mit-text", "MIT", "rights-reserved? mit-grant mit-condition mit-disclaimer?"
    ),
    LicenseRule("mit-short-text", "MIT", "rights-reserved? mit-grant mit-disclaimer"),
    LicenseRule("ncsa-text", "NCSA", "rights-reserved? ncsa-grant"),
    LicenseRule("isc-text", "ISC", "rights-reserved? isc-grant"),
    LicenseRule("0bsd-text", "0BSD", "rights-reserved? 0bsd-grant isc-disclaimer"),
    LicenseRule("hpnd-text", "HPND", "rights-reserved? hpnd-grant"),
    LicenseRule("psf-text", "PSF-2.0", "psf-parties"),
    LicenseRule("boost-text", "BSL-1.0", "boost-title"),
    LicenseRule("zlib-text", "Zlib", "zlib-grant zlib-origin"),
    LicenseRule("unlicense-text", "Unlicense", "unlicense-release"),
    LicenseRule("cc0-text", "CC0-1.0", "cc-legal-code cc0-title"),
    *(
        LicenseRule("cc-text", f"CC-{variant}-4.0", f"acceptance:CC-{variant}-4.0")
        for variant in _CREATIVE_COMMONS
    ),
    LicenseRule(
        "artistic-text",
        "Artistic-1.0",
        "artistic-title artistic-intent artistic-package",
    ),
    LicenseRule("apache-text", "Apache-2.0", "apache-title apache-terms"),
    LicenseRule(
        "apache-header",
        "Apache-2.0",
        "rights-reserved? notice:Apache-2.0 apache-compliance",
    ),
    LicenseRule(
        "apache-foundation-header", "Apache-2.0", "apache-foundation apache-compliance"
    ),
    LicenseRule("mpl-header", "MPL-2.0", "mpl-subject"),
    LicenseRule("mpl-header", "MPL-1.1", "mpl-contents"),
    *(
        LicenseRule("gnu-text", spdx_id, f"title:{spdx_id} gnu-verbatim")
        for spdx_id in _GNU_LICENSES
    ),
    *(
        LicenseRule(
            "gnu-header",
            spdx_id,
            f"rights-reserved? gnu-free? grant:{spdx_id} gnu-hope?",
        )
        for spdx_id in _GNU_LICENSES
    ),
    *(
        LicenseRule(kind, spdx_id, f"{kind}:{spdx_id}")
        for kind in ("tag", "notice")
        for spdx_id in LICENSES
    ),
    LicenseRule(
        "confidential", "LicenseRef-Proprietary", "rights-reserved? no-copying"
    ),
    LicenseRule("reservation", "LicenseRef-Proprietary", "rights-reserved"),
)

# Every rule requires a sentence containing one of these keywords, so texts with none can skip sentence splitting.
LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "permi",
    "prohibited",
    "unencumbered",
    "under",
    "commons",
)
