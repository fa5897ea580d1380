"""What the licence scan looks for: public licence notices, and short phrases that name a licence."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text to find, with the phrases of it that a copy must hold word for word."""

    label: str
    text: str
    keys: tuple[str, ...]


def phrase(label: str, text: str) -> Template:
    """A template that counts only as a whole."""
    return Template(label, text, (text,))


# Phrases that name a licence; every place where one stands is reported.
PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

# The wording of common licence notices, and tags and sentences that stand for a whole licence.
NOTICES = (
    Template("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""", ("permission is hereby granted free of charge", "merge publish distribute sublicense")),
    Template("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
             ("distribute this software for any purpose with or without fee",)),
    Template("apache-2", """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS""", ("www apache org licenses license 2 0",)),
    Template("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer.""", ("redistribution and use in source and binary forms",)),
    Template("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version""",
             ("under the terms of the gnu general public license",)),
    Template("lgpl", """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version""",
             ("under the terms of the gnu lesser general public license",)),
    Template("mpl-2", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""", ("terms of the mozilla public license v 2 0",)),
    Template("unlicense", """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software""", ("free and unencumbered software released into the public domain",)),
    phrase("gpl", "licensed under the gnu general public license"),
    phrase("cc-by-nc", "creative commons attribution noncommercial"),
    phrase("cc-by-sa", "creative commons attribution sharealike"),
    phrase("mit", "spdx license identifier mit"),
    phrase("apache-2", "spdx license identifier apache 2 0"),
    phrase("bsd", "spdx license identifier bsd"),
    phrase("gpl", "spdx license identifier gpl"),
    phrase("lgpl", "spdx license identifier lgpl"),
    phrase("mpl-2", "spdx license identifier mpl 2 0"),
)
