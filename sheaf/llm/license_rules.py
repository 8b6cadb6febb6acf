"""Licence signatures, written for lower-case words with single spaces between them.

One rule a line: ``keyword | pattern | label``. A rule runs only on texts that hold its keyword.
Rules stand in order of priority: of equal matches, the earlier rule's counts.
"""

from __future__ import annotations

# Sentences of licence texts and file headers, and statements that a licence applies.
NOTICES = """
permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy | mit
permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy | bsl-1.0
the above copyright notice and this | the above copyright notice and this permission notice shall be included in all copies | mit
permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee | isc
permission to use | permission to use copy modify and or distribute this software for any purpose | isc
permission to use | permission to use copy modify and distribute this software and its documentation for any purpose | hpnd
redistribution and use | redistribution and use in source and binary forms with or without modification | bsd
redistributions of source | redistributions of source code must retain the above copyright notice | bsd
redistributions in binary | redistributions in binary form must reproduce the above copyright notice | bsd
neither the name | neither the name of (?:the )?[a-z]+(?: [a-z]+)? nor the names of its contributors may be used to endorse | bsd-3-clause
all advertising materials | all advertising materials mentioning features or use of this software must display | bsd-4-clause
altered source versions | altered source versions must be plainly marked as such | zlib
the origin of this software | the origin of this software must not be misrepresented | zlib
you may not use this file | you may not use this file except in compliance with the license | apache
licensed to the apache | licensed to the apache software foundation asf under one or more contributor license agreements | apache-2.0
apache org licenses | (?:https? )?(?:www )?apache org licenses license 2 0 | apache-2.0
free software foundation | under the terms of the gnu general public license as published by the free software foundation | gpl
free software foundation | under the terms of the gnu lesser general public license as published by the free software foundation | lgpl
free software foundation | under the terms of the gnu library general public license as published by the free software foundation | lgpl
free software foundation | under the terms of the gnu affero general public license as published by the free software foundation | agpl
received a copy of the gnu | you should have received a copy of the gnu general public license | gpl
received a copy of the gnu | you should have received a copy of the gnu lesser general public license | lgpl
received a copy of the gnu | you should have received a copy of the gnu affero general public license | agpl
free documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license | gfdl
source code form is subject | this source code form is subject to the terms of the mozilla public license v 2 0 | mpl-2.0
mozilla public license version 1 1 | the contents of this file are subject to the mozilla public license version 1 1 | mpl-1.1
eclipse public | this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 | epl-2.0
eclipse public | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0 | epl-1.0
common development | the contents of this file are subject to the terms of the common development and distribution license | cddl
free and unencumbered | this is free and unencumbered software released into the public domain | unlicense
everyone is permitted | everyone is permitted to copy and distribute verbatim or modified copies of this license document | wtfpl
everyone is permitted | everyone is permitted to copy and distribute verbatim copies of this license document | gpl
you just do what the | you just do what the fuck you want to | wtfpl
beer | if we meet some day and you think this stuff is worth it you can buy me a beer | beerware
used for good | the software shall be used for good not evil | json
this font software | this font software is licensed under the sil open font license | ofl-1.1
has waived all | has waived all copyright and related or neighboring rights | cc0-1.0
has dedicated the work | has dedicated the work to the public domain | cc0-1.0
this work is licensed | this work is licensed under a creative commons attribution | cc-by
creativecommons org | creativecommons org licenses by 4 0 | cc-by-4.0
creativecommons org | creativecommons org licenses by 3 0 | cc-by-3.0
creativecommons org | creativecommons org licenses by sa 4 0 | cc-by-sa-4.0
creativecommons org | creativecommons org licenses by sa 3 0 | cc-by-sa-3.0
creativecommons org | creativecommons org licenses by nd 4 0 | cc-by-nd-4.0
creativecommons org | creativecommons org licenses by nc 4 0 | cc-by-nc-4.0
creativecommons org | creativecommons org licenses by nc sa 4 0 | cc-by-nc-sa-4.0
creativecommons org | creativecommons org licenses by nc nd 4 0 | cc-by-nc-nd-4.0
creativecommons org | creativecommons org publicdomain zero 1 0 | cc0-1.0
creativecommons org | creativecommons org publicdomain mark 1 0 | public-domain
without warranty | without warranty of any kind | no-warranty
the software is provided | the software is provided as is | no-warranty
licensed under | licensed under (?:the )?(?:terms of the )?mit licen[cs]e | mit
licensed under | licensed under (?:the )?(?:terms of the )?apache licen[cs]e | apache
licensed under | licensed under (?:the )?(?:terms of the )?apache licen[cs]e version 2 0 | apache-2.0
licensed under | licensed under (?:the )?(?:terms of the )?bsd licen[cs]e | bsd
licensed under | licensed under (?:the )?(?:terms of the )?(?:gnu )?general public licen[cs]e | gpl
licensed under | licensed under (?:the )?(?:terms of the )?(?:gnu )?lesser general public licen[cs]e | lgpl
licensed under | licensed under (?:the )?(?:terms of the )?(?:gnu )?affero general public licen[cs]e | agpl
released under | released under (?:the )?(?:terms of the )?mit licen[cs]e | mit
released under | released under (?:the )?(?:terms of the )?apache licen[cs]e | apache
released under | released under (?:the )?(?:terms of the )?(?:gnu )?general public licen[cs]e | gpl
distributed under | distributed under (?:the )?(?:terms of the )?mit licen[cs]e | mit
distributed under | distributed under (?:the )?(?:terms of the )?apache licen[cs]e | apache
distributed under | distributed under (?:the )?(?:terms of the )?(?:gnu )?general public licen[cs]e | gpl
spdx license | spdx license identifier mit | mit
spdx license | spdx license identifier mit 0 | mit-0
spdx license | spdx license identifier apache 2 0 | apache-2.0
spdx license | spdx license identifier apache 2 0 with llvm exception | apache-2.0-llvm
spdx license | spdx license identifier bsd 2 clause | bsd-2-clause
spdx license | spdx license identifier bsd 3 clause | bsd-3-clause
spdx license | spdx license identifier 0bsd | 0bsd
spdx license | spdx license identifier isc | isc
spdx license | spdx license identifier zlib | zlib
spdx license | spdx license identifier bsl 1 0 | bsl-1.0
spdx license | spdx license identifier gpl 2 0(?: only)? | gpl-2
spdx license | spdx license identifier gpl 2 0 or later | gpl-2+
spdx license | spdx license identifier gpl 2 0 with linux syscall note | gpl-2-syscall
spdx license | spdx license identifier gpl 3 0(?: only)? | gpl-3
spdx license | spdx license identifier gpl 3 0 or later | gpl-3+
spdx license | spdx license identifier lgpl 2 1(?: only)? | lgpl-2.1
spdx license | spdx license identifier lgpl 2 1 or later | lgpl-2.1+
spdx license | spdx license identifier lgpl 3 0(?: only)? | lgpl-3
spdx license | spdx license identifier lgpl 3 0 or later | lgpl-3+
spdx license | spdx license identifier agpl 3 0(?: only)? | agpl-3
spdx license | spdx license identifier agpl 3 0 or later | agpl-3+
spdx license | spdx license identifier mpl 2 0 | mpl-2.0
spdx license | spdx license identifier epl 2 0 | epl-2.0
spdx license | spdx license identifier cc0 1 0 | cc0-1.0
spdx license | spdx license identifier cc by 4 0 | cc-by-4.0
spdx license | spdx license identifier cc by sa 4 0 | cc-by-sa-4.0
spdx license | spdx license identifier ofl 1 1 | ofl-1.1
spdx license | spdx license identifier unlicense | unlicense
spdx license | spdx license identifier busl 1 1 | busl
"""

# Names and short names of licences: a text may apply the licence or only mention it.
NAMES = """
apache | apache (?:software )?license (?:version |v ?)?2(?: 0)? | apache-2.0
apache | apache (?:software )?license (?:version )?1 1 | apache-1.1
apache | apache (?:software )?license (?:version )?1 0 | apache-1.0
apache | apache 2(?: 0)?(?: license)? | apache-2.0
apache | apache software licen[cs]e | apache
mit | (?:the )?mit licen[cs]e | mit
mit | mit no attribution(?: licen[cs]e)? | mit-0
expat | (?:the )?expat licen[cs]e | mit
x11 | (?:the )?x11 licen[cs]e | x11
bsd | (?:the )?new bsd licen[cs]e | bsd-3-clause
bsd | (?:the )?modified bsd licen[cs]e | bsd-3-clause
bsd | (?:the )?revised bsd licen[cs]e | bsd-3-clause
bsd | (?:the )?3 clause bsd(?: licen[cs]e)? | bsd-3-clause
bsd | bsd 3 clause(?: licen[cs]e)? | bsd-3-clause
bsd | (?:the )?simplified bsd licen[cs]e | bsd-2-clause
bsd | (?:the )?freebsd licen[cs]e | bsd-2-clause
bsd | (?:the )?2 clause bsd(?: licen[cs]e)? | bsd-2-clause
bsd | bsd 2 clause(?: licen[cs]e)? | bsd-2-clause
bsd | (?:the )?original bsd licen[cs]e | bsd-4-clause
bsd | bsd 4 clause(?: licen[cs]e)? | bsd-4-clause
bsd | (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)? | 0bsd
bsd | (?:the )?bsd licen[cs]e | bsd
isc | (?:the )?isc licen[cs]e | isc
zlib | (?:the )?zlib(?: libpng)? licen[cs]e | zlib
libpng | (?:the )?libpng licen[cs]e | libpng
boost | boost software licen[cs]e(?: (?:version )?1 0)? | bsl-1.0
gpl | gpl | gpl
gpl | gpl ?v?1(?: 0)? | gpl-1
gpl | gpl ?v?2(?: 0)? | gpl-2
gpl | gpl ?v?2(?: 0)? or later | gpl-2+
gpl | gpl ?v?3(?: 0)? | gpl-3
gpl | gpl ?v?3(?: 0)? or later | gpl-3+
lgpl | lgpl | lgpl
lgpl | lgpl ?v?2(?: 0)? | lgpl-2
lgpl | lgpl ?v?2 1 | lgpl-2.1
lgpl | lgpl ?v?2 1 or later | lgpl-2.1+
lgpl | lgpl ?v?3(?: 0)? | lgpl-3
lgpl | lgpl ?v?3(?: 0)? or later | lgpl-3+
agpl | agpl | agpl
agpl | agpl ?v?3(?: 0)? | agpl-3
agpl | agpl ?v?3(?: 0)? or later | agpl-3+
general public | (?:gnu )?general public licen[cs]e | gpl
general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?1 | gpl-1
general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)? | gpl-2
general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)? or (?:any )?later | gpl-2+
general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)? | gpl-3
general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)? or (?:any )?later | gpl-3+
lesser general | (?:gnu )?lesser general public licen[cs]e | lgpl
lesser general | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1 | lgpl-2.1
lesser general | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1 or (?:any )?later | lgpl-2.1+
lesser general | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3(?: 0)? | lgpl-3
lesser general | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3(?: 0)? or (?:any )?later | lgpl-3+
library general | (?:gnu )?library general public licen[cs]e | lgpl-2
affero | (?:gnu )?affero general public licen[cs]e | agpl
affero | (?:gnu )?affero general public licen[cs]e (?:version |v ?)?3(?: 0)? | agpl-3
affero | (?:gnu )?affero general public licen[cs]e (?:version |v ?)?3(?: 0)? or (?:any )?later | agpl-3+
free documentation | (?:gnu )?free documentation licen[cs]e | gfdl
free documentation | (?:gnu )?free documentation licen[cs]e (?:version )?1 2 | gfdl-1.2
free documentation | (?:gnu )?free documentation licen[cs]e (?:version )?1 3 | gfdl-1.3
mozilla | mozilla public licen[cs]e | mpl
mozilla | mozilla public licen[cs]e (?:version |v ?)?1 0 | mpl-1.0
mozilla | mozilla public licen[cs]e (?:version |v ?)?1 1 | mpl-1.1
mozilla | mozilla public licen[cs]e (?:version |v ?)?2(?: 0)? | mpl-2.0
mpl | mpl 2 0 | mpl-2.0
eclipse | eclipse public licen[cs]e(?: (?:version |v ?)?1 0)? | epl-1.0
eclipse | eclipse public licen[cs]e (?:version |v ?)?2(?: 0)? | epl-2.0
eclipse | eclipse distribution licen[cs]e | edl
common development | common development and distribution licen[cs]e | cddl
common public | common public licen[cs]e | cpl
common public attribution | common public attribution licen[cs]e | cpal
european | european union public licen[cs]e | eupl
european | european union public licen[cs]e (?:version |v ?)?1 2 | eupl-1.2
cecill | cecill(?: free software)?(?: licen[cs]e)? | cecill
microsoft | microsoft public licen[cs]e | ms-pl
microsoft | microsoft reciprocal licen[cs]e | ms-rl
artistic | (?:perl )?artistic licen[cs]e | artistic
artistic | artistic licen[cs]e (?:version )?2(?: 0)? | artistic-2.0
unlicense | (?:the )?unlicense | unlicense
wtfpl | wtfpl | wtfpl
public licen | do what the fuck you want to public licen[cs]e | wtfpl
beerware | beerware licen[cs]e | beerware
open font | (?:sil )?open font licen[cs]e(?: (?:version )?1 1)? | ofl-1.1
python | python software foundation licen[cs]e | psf
php | php licen[cs]e | php
ruby | ruby licen[cs]e | ruby
postgresql | postgresql licen[cs]e | postgresql
openssl | openssl licen[cs]e | openssl
sleepycat | sleepycat licen[cs]e | sleepycat
academic | academic free licen[cs]e | afl
open software | open software licen[cs]e | osl
educational | educational community licen[cs]e | ecl
university of illinois | university of illinois(?: ncsa)? open source licen[cs]e | ncsa
blue oak | blue oak model licen[cs]e | blueoak
mulan | mulan permissive software licen[cs]e | mulan
ibm public | ibm public licen[cs]e | ipl
apple public | apple public source licen[cs]e | apsl
q public | q public licen[cs]e | qpl
zope | zope public licen[cs]e | zpl
w3c | w3c software(?: notice and)? licen[cs]e | w3c
latex | latex project public licen[cs]e | lppl
server side | server side public licen[cs]e | sspl
business source | business source licen[cs]e | busl
elastic | elastic licen[cs]e | elastic
commons clause | commons clause | commons-clause
open government | open government licen[cs]e | ogl
open database | open database licen[cs]e | odbl
data commons | open data commons open database licen[cs]e | odbl
data commons | open data commons attribution licen[cs]e | odc-by
data commons | open data commons public domain dedication | pddl
community data | community data licen[cs]e agreement | cdla
responsible ai | responsible ai licen[cs]e | rail
cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)? | cc0-1.0
cc by | cc by | cc-by
cc by | cc by 2 0 | cc-by-2.0
cc by | cc by 2 5 | cc-by-2.5
cc by | cc by 3 0 | cc-by-3.0
cc by | cc by 4 0 | cc-by-4.0
cc by | cc by sa | cc-by-sa
cc by | cc by sa 2 0 | cc-by-sa-2.0
cc by | cc by sa 3 0 | cc-by-sa-3.0
cc by | cc by sa 4 0 | cc-by-sa-4.0
cc by | cc by nd | cc-by-nd
cc by | cc by nd 4 0 | cc-by-nd-4.0
cc by | cc by nc | cc-by-nc
cc by | cc by nc 3 0 | cc-by-nc-3.0
cc by | cc by nc 4 0 | cc-by-nc-4.0
cc by | cc by nc sa | cc-by-nc-sa
cc by | cc by nc sa 3 0 | cc-by-nc-sa-3.0
cc by | cc by nc sa 4 0 | cc-by-nc-sa-4.0
cc by | cc by nc nd | cc-by-nc-nd
cc by | cc by nc nd 4 0 | cc-by-nc-nd-4.0
creative commons | creative commons attribution | cc-by
creative commons | creative commons attribution 3 0 | cc-by-3.0
creative commons | creative commons attribution 4 0 | cc-by-4.0
creative commons | creative commons attribution share ?alike | cc-by-sa
creative commons | creative commons attribution share ?alike 3 0 | cc-by-sa-3.0
creative commons | creative commons attribution share ?alike 4 0 | cc-by-sa-4.0
creative commons | creative commons attribution no ?deriv(?:ative)?s | cc-by-nd
creative commons | creative commons attribution non ?commercial | cc-by-nc
creative commons | creative commons attribution non ?commercial 4 0 | cc-by-nc-4.0
creative commons | creative commons attribution non ?commercial share ?alike | cc-by-nc-sa
creative commons | creative commons attribution non ?commercial share ?alike 4 0 | cc-by-nc-sa-4.0
creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s | cc-by-nc-nd
public domain | released (?:in|into|to) the public domain | public-domain
public domain | placed (?:in|into) the public domain | public-domain
public domain | dedicated to the public domain | public-domain
public domain | in the public domain | public-domain
rights reserved | all rights reserved | proprietary
proprietary | proprietary and confidential | proprietary
unauthorized copying | unauthorized copying of this file | proprietary
"""


def signature_rules() -> list[dict]:
    """All rules in order of priority: ``keyword``, ``pattern``, ``label`` and ``sure`` (0 to 1)."""
    return [dict(zip(("keyword", "pattern", "label"), line.split(" | ")), sure=sure)
            for table, sure in ((NOTICES, 1.0), (NAMES, 0.6)) for line in table.strip().split("\n")]
