"""Wording of common licenses as templates, and phrases that name a license.

Optional wording stands between ``<<beginOptional>>`` and ``<<endOptional>>``; a
``<<var;match="...">>`` stands for wording that differs from text to text.
"""

#: Names of licenses in running text.
PHRASES = {
    "mit": ["mit license"],
    "apache": ["apache license"],
    "gpl": ["general public license"],
}

_WARRANTY = """THIS SOFTWARE IS PROVIDED BY <<var;match=".{1,200}">> "AS IS" AND ANY EXPRESS<<beginOptional>>ED<<endOptional>>
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;match=".{1,200}">> BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_TITLED = '<<beginOptional>><<beginOptional>>The <<endOptional>>{} License<<endOptional>>' \
          '<<beginOptional>>Copyright <<var;match=".{{0,500}}">><<endOptional>>'

#: License identifiers and the wordings that put a text under them.
LICENSES = {
    "MIT": [
        _TITLED.format("MIT") + """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;match=".{1,200}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        '<<var;match="licensed|released|distributed|available">> under the <<beginOptional>>terms of the<<endOptional>> MIT license',
    ],
    "ISC": [
        _TITLED.format("ISC") + """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;match=".{1,200}">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;match=".{1,200}">> BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "BSD-2-Clause": [f"{_REDISTRIBUTION} {_WARRANTY}"],
    "BSD-3-Clause": [f"""{_REDISTRIBUTION} <<beginOptional>>3.<<endOptional>> Neither the name of <<var;match=".{{1,200}}">>
nor the names of its contributors may be used to endorse or promote products derived from this software without specific
prior written permission. {_WARRANTY}"""],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
<<var;match=".{1,100}">> Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License.<<endOptional>>""",
    ],
    "GPL-2.0": [
        'licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License, version 2',
        """under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version""",
    ],
    "GPL-3.0": [
        'licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License, version 3',
        """under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3
of the License, or (at your option) any later version""",
    ],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
<<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one at
<<var;match="http|https">> mozilla.org/MPL/2.0<<endOptional>>"""],
    "CC-BY-4.0": ['licensed under <<beginOptional>>a <<endOptional>>'
                  '<<var;match="CC BY|Creative Commons Attribution">> 4.0'],
    "CC-BY-NC-4.0": ['licensed under <<beginOptional>>a <<endOptional>>'
                     '<<var;match="CC BY-NC|Creative Commons Attribution-NonCommercial">> 4.0'],
}
