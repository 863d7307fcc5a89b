"""Templates for detecting common licenses, as (label, text) pairs."""

# Names commonly used to refer to each license.
LICENSE_NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
    ("lgpl", "Lesser General Public License"),
    ("agpl", "Affero General Public License"),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("bsd", "BSD License"),
    ("bsd", "BSD 2-Clause"),
    ("bsd", "BSD 3-Clause"),
    ("isc", "ISC License"),
    ("cc0", "CC0 1.0"),
    ("cc-by", "CC BY 3.0"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("all-rights-reserved", "All rights reserved"),
)

# Standard grant clauses and file headers specified by each license.
LICENSE_NOTICES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    *(
        (
            label,
            f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {variant}
            General Public License as published by the Free Software Foundation""",
        )
        for label, variant in (("gpl", ""), ("lgpl", "Lesser"), ("agpl", "Affero"))
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
