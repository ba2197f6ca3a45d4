"""Text templates for common licenses and license notices, by SPDX identifier."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE} 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""
GNU_NOTICE = "GNU {name} Public License, version {version}"
GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# (license ID, template text) pairs. A license may have several templates.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", MIT),
    ("MIT", "under the MIT License"),
    ("ISC", ISC),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", BSD_2_CLAUSE),
    ("BSD-3-Clause", BSD_3_CLAUSE),
    ("MPL-2.0", MPL),
    ("Unlicense", UNLICENSE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        (spdx_id, template.format(name=name, version=version))
        for spdx_id, (name, version) in GNU_LICENSES.items()
        for template in (GNU_HEADER, GNU_NOTICE)
    ),
    *(
        (f"CC-{terms}-4.0", template)
        for terms, name in CREATIVE_COMMONS.items()
        for template in (f"CC {terms} 4.0", f"Creative Commons {name} 4.0")
    ),
)
