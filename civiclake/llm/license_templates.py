"""Phrases and templates used for license detection."""

# Maps each phrase to its license label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, text) pairs: names of common licenses and single sentences from their standard notices.
TEMPLATES = (
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    ("apache-2", "Apache License, Version 2.0"),
    (
        "apache-2",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("gfdl", "GNU Free Documentation License"),
    ("mpl-2", "Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike License"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives License"),
    ("all-rights-reserved", "All rights reserved"),
)
