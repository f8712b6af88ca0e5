"""License texts as they stand in real files, wrapped and commented."""

import pytest

from gridwell.llm.licenses import notices_in

BSD2 = """Copyright (c) 2020, Some Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD3 = BSD2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 */"""
LGPL = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
ISC = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software"""


@pytest.mark.parametrize(
    "text, names",
    [
        (BSD2, {"all-rights-reserved", "BSD-2-Clause"}),
        (BSD3, {"all-rights-reserved", "BSD-3-Clause"}),
        (BSD3.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "), {"all-rights-reserved", "BSD-3-Clause"}),
        (GPL.format(2), {"GPL-2.0-or-later"}),
        (GPL.format(3), {"GPL-3.0-or-later"}),
        (GPL.format(3).replace("GNU General", "GNU Affero General"), {"AGPL-3.0-or-later"}),
        (LGPL, {"LGPL-2.1-or-later"}),
        (ISC, {"ISC"}),
        (BOOST, {"BSL-1.0"}),
        ("// SPDX-License-Identifier: Apache-2.0\nint main() {}", {"Apache-2.0"}),
        ("/* SPDX-License-Identifier: GPL-2.0-only */", {"GPL-2.0"}),
        ("# SPDX-License-Identifier: MIT", {"MIT"}),
        ("This project is not released under the MIT License.", set()),
        ("It is no longer licensed under CC BY 4.0.", set()),
        ("Do not worry. Released under the MIT License.", {"MIT"}),
    ],
)
def test_license_of_a_file(text, names):
    assert {name for _, name, _, _ in notices_in(text.split("\n"))} == names
