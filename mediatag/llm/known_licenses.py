"""Texts of common licences and the short notices that name one.

Long texts stand in the folder ``license_texts``, one file per licence.
"""

from __future__ import annotations

import re
from importlib.resources import files

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

{AS_IS}"""

ZERO_BSD_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted."""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR
BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

ISC = f"""{ZERO_BSD_GRANT[:-1]}, provided that the above copyright notice and this permission notice appear in all copies.

{ISC_DISCLAIMER}"""

BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "0BSD": f"{ZERO_BSD_GRANT}\n\n{ISC_DISCLAIMER}",
    "BSD-2-Clause": BSD_CLAUSES + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CLAUSES + BSD_NAMES + BSD_DISCLAIMER,
}

# Headings that stand above a text or are left out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "MIT",
            "Expat License", "The Expat License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC"],
    "0BSD": ["0BSD", "BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)",
             "Zero-Clause BSD License", "BSD 0-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause", "BSD License",
                     "The BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License",
                     "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause", "BSD License",
                     "The BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                     "The New BSD License", "Modified BSD License", "Revised BSD License"],
    "CC-BY-SA-4.0": ["Creative Commons"],
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Where the Free Software Foundation has been; its licences name the address of their time.
ADDRESS = r"51\s+Franklin\s+St(reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
             "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
             "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
             "675 Mass Ave, Cambridge, MA 02139, USA"]

# What a notice calls a licence.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under",
            "This work is licensed under", "This software is released under"]


def full_texts() -> dict[str, str]:
    """The whole text of every licence, without a heading that may be left out."""
    stored = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
              for file in files(__package__).joinpath("license_texts").iterdir()
              if file.name.endswith(".txt")}
    return TEXTS | stored


def _forms(licence: str, text: str) -> set[str]:
    """A text under each of its headings, with each address, with and without what follows its terms."""
    terms, end, _ = text.partition(END_OF_TERMS)
    forms = {text, terms, terms + end}
    forms |= {re.sub(ADDRESS, address, form) for form in forms for address in ADDRESSES}
    if licence == "CC0-1.0":
        forms.add(text.replace("Creative Commons Legal Code", "", 1))
    return forms | {f"{title}\n\n{form}" for form in forms for title in TITLES.get(licence, [])}


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of all licences and notices; ids are those of SPDX."""
    notices = [(licence, f"{opening} {name}.") for licence, names in NAMES.items()
               for name in names for opening in OPENINGS]
    texts = [(licence, form) for licence, text in full_texts().items()
             for form in sorted(_forms(licence, text))]
    return [*texts, *notices]
