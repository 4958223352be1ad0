"""Licence signatures, most specific first: ``label | keyword | pattern``.

Patterns match lower-cased words joined by single spaces, so "GPL-3.0" reads
"gpl 3 0". A rule is tried only on texts that contain its keyword.
"""

from __future__ import annotations

#: Phrases that are always reported, wherever their words stand one after another.
BASE = """
gpl    | gnu general public license | gnu general public license
apache | apache license             | apache license
cc-by  | cc by                      | cc by
mit    | mit license                | mit license
"""

#: Grants and notices that name a licence and its version.
GRANTS = r"""
agpl-3.0-or-later | affero | gnu affero general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3 (?:0 )?(?:of the license )?or (?:at your option )?any later version
agpl-3.0     | affero     | gnu affero general public license (?:version|v) ?3(?: 0)?
agpl-3.0     | agpl       | agpl (?:version |v ?)?3(?: 0)?(?: only)?
lgpl-2.1-or-later | lesser | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2 1 (?:of the license )?or (?:at your option )?any later version
lgpl-3.0     | lesser     | gnu lesser general public license (?:version|v) ?3(?: 0)?
lgpl-2.1     | lesser     | gnu lesser general public license (?:version|v) ?2 1
lgpl-2.0     | library    | gnu library general public license (?:version|v) ?2(?: 0)?
lgpl-3.0     | lgpl       | lgpl (?:version |v ?)?3(?: 0)?(?: only)?
lgpl-2.1     | lgpl       | lgpl (?:version |v ?)?2 1(?: only)?
lgpl-2.0     | lgpl       | lgpl (?:version |v ?)?2(?: 0)?
gpl-3.0-or-later | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3 (?:0 )?(?:of the license )?or (?:at your option )?any later version
gpl-2.0-or-later | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2 (?:0 )?(?:of the license )?or (?:at your option )?any later version
gpl-3.0      | general public | gnu general public license (?:version|v) ?3(?: 0)?
gpl-2.0      | general public | gnu general public license (?:version|v) ?2(?: 0)?
gpl-1.0      | general public | gnu general public license (?:version|v) ?1(?: 0)?
gpl-3.0      | gpl        | (?:gnu )?gpl (?:version |v ?)?3(?: 0)?(?: only)?
gpl-2.0      | gpl        | (?:gnu )?gpl (?:version |v ?)?2(?: 0)?(?: only)?
gpl-2.0-with-classpath-exception | classpath | gpl (?:version |v ?)?2 (?:0 )?with (?:the )?classpath exception
gfdl-1.3     | free documentation | gnu free documentation license (?:version|v) ?1 3
gfdl-1.2     | free documentation | gnu free documentation license (?:version|v) ?1 2
gfdl-1.1     | free documentation | gnu free documentation license (?:version|v) ?1 1
apache-2.0   | apache     | licensed under the apache license version 2 0
apache-2.0   | apache     | apache (?:software )?license (?:version |v ?)?2(?: 0)?
apache-1.1   | apache     | apache (?:software )?license (?:version |v ?)?1 1
apache-1.0   | apache     | apache (?:software )?license (?:version |v ?)?1 0
cc-by-nc-nd-4.0 | nc nd   | cc by nc nd 4 0
cc-by-nc-nd-3.0 | nc nd   | cc by nc nd 3 0
cc-by-nc-nd-2.5 | nc nd   | cc by nc nd 2 5
cc-by-nc-nd-2.0 | nc nd   | cc by nc nd 2 0
cc-by-nc-sa-4.0 | nc sa   | cc by nc sa 4 0
cc-by-nc-sa-3.0 | nc sa   | cc by nc sa 3 0
cc-by-nc-sa-2.5 | nc sa   | cc by nc sa 2 5
cc-by-nc-sa-2.0 | nc sa   | cc by nc sa 2 0
cc-by-nc-4.0 | by nc      | cc by nc 4 0
cc-by-nc-3.0 | by nc      | cc by nc 3 0
cc-by-nc-2.5 | by nc      | cc by nc 2 5
cc-by-nc-2.0 | by nc      | cc by nc 2 0
cc-by-nd-4.0 | by nd      | cc by nd 4 0
cc-by-nd-3.0 | by nd      | cc by nd 3 0
cc-by-nd-2.0 | by nd      | cc by nd 2 0
cc-by-sa-4.0 | by sa      | cc by sa 4 0
cc-by-sa-3.0 | by sa      | cc by sa 3 0
cc-by-sa-2.5 | by sa      | cc by sa 2 5
cc-by-sa-2.0 | by sa      | cc by sa 2 0
cc-by-4.0    | cc by      | cc by 4 0
cc-by-3.0    | cc by      | cc by 3 0
cc-by-2.5    | cc by      | cc by 2 5
cc-by-2.0    | cc by      | cc by 2 0
cc-by-nc-nd  | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?
cc-by-nc-sa  | creative commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc     | creative commons | creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nd     | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?
cc-by-sa     | creative commons | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-4.0    | creative commons | creative commons attribution (?:international )?4 0(?: international)?
cc-by-3.0    | creative commons | creative commons attribution 3 0(?: unported)?
cc0-1.0      | cc0        | cc0 1 0(?: universal)?
cc0-1.0      | creative commons | creative commons zero(?: v?1 0)?
bsd-4-clause | bsd        | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: license)?
bsd-3-clause | bsd        | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: license)?
bsd-2-clause | bsd        | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: license)?
0bsd         | bsd        | (?:0bsd|zero clause bsd)(?: license)?
mit-0        | no attribution | mit no attribution(?: license)?
mpl-2.0      | mozilla    | mozilla public license (?:version |v ?)?2(?: 0)?
mpl-1.1      | mozilla    | mozilla public license (?:version |v ?)?1 1
mpl-1.0      | mozilla    | mozilla public license (?:version |v ?)?1 0
mpl-2.0      | mpl        | mpl (?:version |v ?)?2(?: 0)?
epl-2.0      | eclipse    | eclipse public license (?:version |v ?)?2(?: 0)?
epl-1.0      | eclipse    | eclipse public license (?:version |v ?)?1(?: 0)?
edl-1.0      | eclipse    | eclipse distribution license (?:version |v ?)?1(?: 0)?
cddl-1.1     | common development | common development and distribution license (?:version |v ?)?1 1
cddl-1.0     | common development | common development and distribution license (?:version |v ?)?1 0
cpl-1.0      | common public | common public license (?:version |v ?)?1(?: 0)?
eupl-1.2     | european union public | european union public licen[cs]e (?:version |v ?)?1 2
eupl-1.1     | european union public | european union public licen[cs]e (?:version |v ?)?1 1
eupl-1.2     | eupl       | eupl (?:version |v ?)?1 2
artistic-2.0 | artistic   | artistic license (?:version |v ?)?2(?: 0)?
artistic-1.0 | artistic   | artistic license (?:version |v ?)?1(?: 0)?
bsl-1.0      | boost      | boost software license (?:version |v ?)?1(?: 0)?
busl-1.1     | business source | business source license (?:version |v ?)?1 1
osl-3.0      | open software | open software license (?:version |v ?)?3(?: 0)?
afl-3.0      | academic free | academic free license (?:version |v ?)?3(?: 0)?
ofl-1.1      | open font  | (?:sil )?open font license (?:version |v ?)?1 1
odbl-1.0     | open database | open database license(?: odbl)? (?:version |v ?)?1 0
php-3.01     | php        | php license (?:version |v ?)?3 01
zpl-2.1      | zope       | zope public license (?:version |v ?)?2 1
lppl-1.3c    | latex project | latex project public license (?:version |v ?)?1 3c?
ecl-2.0      | educational community | educational community license (?:version |v ?)?2(?: 0)?
ms-pl        | microsoft  | microsoft public license(?: ms pl)?
ms-rl        | microsoft  | microsoft reciprocal license(?: ms rl)?
sspl-1.0     | server side public | server side public license (?:version |v ?)?1
elastic-2.0  | elastic    | elastic license (?:version |v ?)?2(?: 0)?
openrail-m   | openrail   | (?:creativeml |bigscience )?openrail m(?: license)?
"""

#: Sentences of licence texts that appear without the licence's name.
PASSAGES = r"""
mit          | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit          | without warranty | the software is provided as is without warranty of any kind express or implied
isc          | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd          | source and binary | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
gpl          | free software | this program is free software you can redistribute it and or modify it
lgpl         | free software | this library is free software you can redistribute it and or modify it
gpl          | copyleft   | everyone is permitted to copy and distribute verbatim copies of this license document
apache-2.0   | compliance | you may not use this file except in compliance with the license
apache-2.0   | basis      | distributed on an as is basis without warranties or conditions of any kind
mpl-2.0      | source code form | this source code form is subject to the terms of the mozilla public license
zlib         | altered source | altered source versions must be plainly marked as such
zlib         | misrepresented | the origin of this software must not be misrepresented
unlicense    | unencumbered | this is free and unencumbered software released into the public domain
wtfpl        | what the   | you just do what the (?:fuck|f) you want to
bsl-1.0      | machine executable | in the form of machine executable object code generated by a source language processor
ofl-1.1      | reserved font | no modified version of the font software may use the reserved font name
cc-by        | attribution | you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by-sa     | same license | you must distribute your contributions under the same license as the original
cc-by-nc     | commercial purposes | you may not use the material for commercial purposes
cc0-1.0      | dedicated  | dedicated the work to the public domain by waiving all of (?:his or her|their) rights
beerware     | beer       | you can buy me a beer in return
json         | not evil   | the software shall be used for good not evil
postgresql   | written agreement | for any purpose without fee and without a written agreement is hereby granted
proprietary  | confidential | (?:this (?:file|document|source code) is )?proprietary and confidential
all-rights-reserved | rights reserved | all rights reserved
"""

#: Names without a version.
NAMES = r"""
agpl         | affero     | (?:gnu )?affero general public license
lgpl         | lesser     | (?:gnu )?lesser general public license
lgpl         | library    | gnu library general public license
gpl          | general public | general public license
gfdl         | free documentation | gnu free documentation license
agpl         | agpl       | agpl
lgpl         | lgpl       | lgpl
gpl          | gpl        | (?:gnu )?gpl
apache       | apache     | apache (?:software )?licen[cs]ed?
cc-by-nc-nd  | nc nd      | cc by nc nd
cc-by-nc-sa  | nc sa      | cc by nc sa
cc-by-nc     | by nc      | cc by nc
cc-by-nd     | by nd      | cc by nd
cc-by-sa     | by sa      | cc by sa
creative-commons | creative commons | creative commons(?: attribution)?(?: licen[cs]e)?
cc0          | cc0        | cc0
mit          | mit licen  | mit licen[cs]ed
expat        | expat      | expat license
x11          | x11        | x11 license
bsd          | bsd        | bsd(?: style)? licen[cs]ed?
isc          | isc        | isc license
mpl          | mozilla    | mozilla public license
epl          | eclipse    | eclipse public license
cddl         | common development | common development and distribution license
eupl         | european union public | european union public licen[cs]e
artistic     | artistic   | artistic license
bsl          | boost      | boost software license
ofl          | open font  | open font license
odbl         | open database | open database license
unlicense    | unlicense  | unlicense
wtfpl        | wtfpl      | wtfpl
zlib         | zlib       | zlib(?: libpng)? license
ncsa         | ncsa       | (?:university of illinois )?ncsa open source license
python       | python     | python software foundation license
ruby         | ruby       | ruby license
perl         | perl       | same terms as perl itself
postgresql   | postgresql | postgresql license
openssl      | openssl    | openssl license
llama        | llama      | llama (?:[23] )?community license
public-domain | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
"""

#: Identifiers that stand after an SPDX tag.
SPDX_IDS = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0
BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1
CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0
CDDL-1.0 CDDL-1.1 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.3-only GFDL-1.3-or-later
GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later HPND ICU ISC LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA
ODbL-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 SSPL-1.0 Unicode-3.0 Unlicense UPL-1.0
Vim W3C WTFPL X11 Zlib ZPL-2.1
"""
