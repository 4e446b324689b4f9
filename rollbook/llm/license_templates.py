"""Names and standard notices of common licenses, in their publishers' wording."""

TEMPLATES = {
    "all-rights-reserved": ("all rights reserved",),
    "apache": (
        "apache license",
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    "bsd": (
        "bsd license",
        "SPDX-License-Identifier: BSD",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    "cc-by": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "gpl": (
        "general public license",
        "SPDX-License-Identifier: GPL",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    "isc": (
        "isc license",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "mit": (
        "mit license",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "mpl": (
        "mozilla public license",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    "unlicense": (
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
}
