"""Standard notices and names used to detect common licences."""

# Licence names, matched as exact word sequences and mapped to their labels.
LICENSE_NAME_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:"""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone
    is free to copy, modify, publish, use, compile, sell, or distribute this software"""

# Reference passages for each licence label.
TEMPLATES = {
    "mit": [_MIT_GRANT, "under the MIT License"],
    "apache": [_APACHE_NOTICE, "Apache License, Version 2.0"],
    "gpl": [
        _GNU_NOTICE.format(name="GNU General Public License"),
        "GNU General Public License",
    ],
    "lgpl": [
        _GNU_NOTICE.format(name="GNU Lesser General Public License"),
        "Lesser General Public License",
    ],
    "agpl": [
        _GNU_NOTICE.format(name="GNU Affero General Public License"),
        "Affero General Public License",
    ],
    "bsd-2-clause": [_BSD_CONDITIONS, "BSD 2-Clause"],
    "bsd-3-clause": [f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "BSD 3-Clause"],
    "isc": [_ISC_GRANT, "the ISC License"],
    "mpl": [_MOZILLA_NOTICE, "Mozilla Public License"],
    "unlicense": [_UNLICENSE_GRANT],
    "cc0": ["CC0 1.0 Universal"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives"],
    "all-rights-reserved": ["All rights reserved"],
}
