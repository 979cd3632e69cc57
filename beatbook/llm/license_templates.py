"""Text templates that the license scan matches against."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A phrase that tags a text with `label` when at least `min_coverage` of its words are found in order.

    A coverage of 1 requires the words to be contiguous. Case and punctuation are ignored.
    """

    name: str
    label: str
    text: str
    min_coverage: float = 1.0


# The names of the three most common software licenses.
LICENSE_NAMES = (
    Template("mit name", "mit", "MIT License"),
    Template("apache name", "apache", "Apache License"),
    Template("gpl name", "gpl", "General Public License"),
)

# Other license names, abbreviations, SPDX tags and rights statements.
SHORT_MARKERS = (
    Template("agpl name", "agpl", "Affero General Public License"),
    Template("lgpl name", "lgpl", "Lesser General Public License"),
    Template("bsd name", "bsd", "BSD License"),
    Template("isc name", "isc", "ISC License"),
    Template("mpl name", "mpl", "Mozilla Public License"),
    Template("cc-by mark", "cc-by", "CC BY 4.0"),
    Template("cc-by name", "cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc mark", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd mark", "cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd name", "cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa mark", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0 mark", "cc0", "CC0 1.0"),
    Template("mit tag", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache tag", "apache", "SPDX-License-Identifier: Apache"),
    Template("gpl tag", "gpl", "SPDX-License-Identifier: GPL"),
    Template("bsd tag", "bsd", "SPDX-License-Identifier: BSD"),
    Template("rights reserved", "all-rights-reserved", "All rights reserved"),
)

# The opening sentences of the standard notices, which often appear with minor wording changes.
NOTICES = tuple(
    Template(f"{label} notice", label, text, min_coverage=0.75)
    for label, text in {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file",
        "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software",
    }.items()
)

TEMPLATES = (*LICENSE_NAMES, *SHORT_MARKERS, *NOTICES)
