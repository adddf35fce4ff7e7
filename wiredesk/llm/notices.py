"""Standard license notices used as templates for license detection."""

# (SPDX identifier, family, notice text): short license statements and the notices prescribed by each license.
# Licenses in a family have very similar text, so only the best matches within a family are reported.
STANDARD_NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"),
    ("MIT", "MIT", "under the MIT License"),
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    ("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "LicenseRef-BSD-Style",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *(
        (spdx_id, "GNU", notice)
        for spdx_id, name, version in (
            ("GPL-2.0", "GNU General Public License", "2"),
            ("GPL-3.0", "GNU General Public License", "3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "3"),
            ("AGPL-3.0", "GNU Affero General Public License", "3"),
        )
        for notice in (
            f"{name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            f"Software Foundation, either version {version} of the License, or (at your option) any later version",
        )
    ),
    *(
        (f"CC-{terms}-4.0", "Creative Commons", notice)
        for terms, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for notice in (f"CC {terms} 4.0", f"Creative Commons {name} 4.0")
    ),
    ("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
