"""Default license notice templates."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

TEMPLATE_SCHEMA = "license string, family string, text string"

# Standard license notices, and the short forms commonly used to refer to each license.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_NOTICES = {
    ("MIT", "MIT"): (
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("Apache-2.0", "Apache"): ("Apache License, Version 2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD"): ("BSD 2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "BSD"): ("BSD 3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    ("ISC", "ISC"): (
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "MPL"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    ("Unlicense", "Unlicense"): (
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0"): ("CC0 1.0",),
    ("All-Rights-Reserved", "Reserved"): (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}
_GNU_NAMES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_FORMS = (
    "{name}, version {version}",
    "{name} v{version}",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version.",
)
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return each default notice's ``license``, ``family`` (a group of similarly worded licenses) and ``text``."""
    rows = [
        (name, family, text)
        for (name, family), texts in _NOTICES.items()
        for text in texts
    ]
    rows += [
        (
            f"{short_name}-{float(version)}",
            "GNU",
            notice_format.format(name=name, version=version),
        )
        for short_name, (name, versions) in _GNU_NAMES.items()
        for version in versions
        for notice_format in _GNU_FORMS
    ]
    rows += [
        (f"CC-{short_name}-{version}", "CC", text)
        for short_name, name in _CREATIVE_COMMONS_NAMES.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (f"CC {short_name} {version}", f"Creative Commons {name} {version}")
    ]
    spdx_licenses = sorted(
        {(name, family) for name, family, _ in rows if family != "Reserved"}
    )
    rows += [
        (name, family, f"SPDX-License-Identifier: {name}")
        for name, family in spdx_licenses
    ]
    templates_json = json.dumps(
        [
            {"license": name, "family": family, "text": text}
            for name, family, text in rows
        ]
    )
    templates = from_json(lit(templates_json), f"array<struct<{TEMPLATE_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(templates))
