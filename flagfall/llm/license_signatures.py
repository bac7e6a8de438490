"""Hand-written license signatures, based on the public license texts and their SPDX ids.

Each table row has a label, the keywords that must all appear in a text, and a regular expression.
The regex is matched against the text's lowercased words joined by single spaces, so "GPL-3.0"
becomes `gpl 3 0`. The `{v}` placeholder matches an optional "version" before a number, and `{gap}`
matches up to twelve arbitrary words.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Strength of a signature's evidence. Higher priorities take precedence on overlap."""

    BASE = 0
    NAME = 1
    VERSION = 2
    WORDING = 3
    DECLARATION = 4


CONFIDENCE = {
    Priority.BASE: 0.4,
    Priority.NAME: 0.6,
    Priority.VERSION: 0.8,
    Priority.WORDING: 0.95,
    Priority.DECLARATION: 1.0,
}


class Signature(NamedTuple):
    label: str
    priority: Priority
    keywords: tuple[str, ...]
    pattern: str


_BASE_TABLE = """
gpl; gnu general; gnu general public license
apache; apache license; apache license
cc-by; cc; cc by
mit; mit license; mit license
"""

_NAME_TABLE = """
agpl; affero; (?:gnu )?affero (?:general public licen[cs]e|gpl)
agpl; agpl; (?:gnu )?agpl
lgpl; lesser; (?:gnu )?lesser (?:gnu )?(?:general public licen[cs]e|gpl)
lgpl; library general; (?:gnu )?library general public licen[cs]e
lgpl; lgpl; (?:gnu )?lgpl
gpl; gnu; gnu (?:gpl|(?:general )?public licen[cs]e)
gpl; gpl; gpl licen[cs]ed?|under the gpl
gfdl; gnu documentation; gnu free documentation licen[cs]e
gfdl; gfdl; gfdl
apache; apache; apache (?:software )?licen[cs]ed?
mit; mit licence; mit licence
mit; mit licensed; mit licensed|licensed under (?:the )?mit
mit; expat; expat licen[cs]e
x11; x11; x11 licen[cs]e
bsd; bsd; bsd (?:style |like )?licen[cs]ed?
isc; isc; isc licen[cs]ed?
mpl; mozilla; mozilla public licen[cs]e
epl; eclipse; eclipse public licen[cs]e
edl; eclipse; eclipse distribution licen[cs]e
cddl; development distribution; common development and distribution licen[cs]e
cpl; common public; common public licen[cs]e
cpal; attribution public; common public attribution licen[cs]e
eupl; european public; european union public licen[cs]e
artistic; artistic; perl artistic licen[cs]e|under the artistic licen[cs]e
afl; academic; academic free licen[cs]e
osl; software open; open software licen[cs]e
ecl; educational; educational community licen[cs]e
bsl; boost; boost software licen[cs]e
busl; business source; business source licen[cs]e
sspl; server public; server side public licen[cs]e
elastic; elastic; elastic licen[cs]e
fsl; functional source; functional source licen[cs]e
ms-pl; microsoft public; microsoft public licen[cs]e
ms-rl; microsoft reciprocal; microsoft reciprocal licen[cs]e
apsl; apple public; apple public source licen[cs]e
ipl; ibm; ibm public licen[cs]e
npl; netscape; netscape public licen[cs]e
spl; sun public; sun public licen[cs]e
qpl; q public; q public licen[cs]e
rpl; reciprocal; reciprocal public licen[cs]e
lppl; latex; latex project public licen[cs]e
ofl; font open; (?:sil )?open font licen[cs]e
ufl; ubuntu font; ubuntu font licen[cs]e
upl; universal permissive; universal permissive licen[cs]e
zpl; zope; zope public licen[cs]e
psf; python; python software foundation licen[cs]e
php; php; php licen[cs]e
ruby; ruby; ruby licen[cs]e
vim; vim; vim licen[cs]e
postgresql; postgresql; postgresql licen[cs]e
openssl; openssl; openssl licen[cs]e
openldap; openldap; openldap public licen[cs]e
zlib; zlib; zlib (?:libpng )?licen[cs]e
ncsa; ncsa; ncsa open source licen[cs]e
nasa; nasa agreement; nasa open source agreement
sleepycat; sleepycat; sleepycat (?:public )?licen[cs]e
w3c; w3c; w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e
unicode; unicode; unicode (?:inc )?licen[cs]e
cecill; cecill; cecill licen[cs]e|licence cecill
mulan; mulan; mulan (?:psl|permissive software licen[cs]e)
blue-oak; oak model; blue oak model licen[cs]e
polyform; polyform; polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
hippocratic; hippocratic; hippocratic licen[cs]e
commons-clause; commons clause; commons clause licen[cs]e condition
unlicense; unlicense; the unlicense
wtfpl; wtfpl; wtfpl
beerware; beer ware; beer ware licen[cs]e
odbl; database open; open database licen[cs]e
odc-by; commons data; open data commons attribution licen[cs]e
pddl; dedication; public domain dedication and licen[cs]e
cdla; community agreement; community data licen[cs]e agreement
ogl; government open; open government licen[cs]e
etalab; ouverte; licence ouverte
dl-de; datenlizenz; datenlizenz deutschland
art-libre; libre art; licence art libre
openrail; openrail; (?:creativeml |bigscience |bigcode )?openrail(?: m)?
llama; llama community; llama (?:\\d ){0,2}community licen[cs]e
cc-by-nc-nd; cc nc; cc by nc nd
cc-by-nc-sa; cc nc; cc by nc sa
cc-by-nc; cc nc; cc by nc
cc-by-nd; cc; cc by nd
cc-by-sa; cc; cc by sa
cc-by-nc-nd; attribution; (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa; attribution; (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc; attribution; (?:creative commons )?attribution non ?commercial
cc-by-nd; attribution; (?:creative commons )?attribution no ?deriv(?:ative)?s
cc-by-sa; attribution; (?:creative commons )?attribution share ?alike
cc-by; commons attribution; creative commons attribution
cc-by-sa; namensnennung; (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc; namensnennung; (?:creative commons )?namensnennung nicht ?kommerziell
cc-by; commons namensnennung; creative commons namensnennung
cc-by-sa; partage; (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc; commerciale; (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa; compartirigual; (?:creative commons )?(?:atribución|reconocimiento) compartirigual
cc-by-nc; nocomercial; (?:creative commons )?(?:atribución|reconocimiento) nocomercial
cc-by; commons; creative commons (?:atribución|reconocimiento|attribuzione)
cc0; cc0; cc0
cc0; commons zero; creative commons zero
public-domain; domain public; (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain; domain mark; public domain mark
proprietary; reserved; all rights reserved
proprietary; vorbehalten; alle rechte vorbehalten
proprietary; réservés; tous droits réservés
proprietary; reservados; todos (?:los derechos|os direitos) reservados
proprietary; riservati; tutti i diritti (?:sono )?riservati
proprietary; voorbehouden; alle rechten voorbehouden
proprietary; proprietary confidential; proprietary and confidential|confidential and proprietary
"""

_VERSION_TABLE = """
agpl-3.0; affero; (?:gnu )?affero general public licen[cs]e {v}3(?: 0)?
agpl-3.0; agpl; agpl {v}3(?: 0)?
agpl-3.0; agplv3; agplv3
lgpl-3.0; lesser; (?:gnu )?lesser (?:gnu )?general public licen[cs]e {v}3(?: 0)?
lgpl-2.1; lesser; (?:gnu )?lesser (?:gnu )?general public licen[cs]e {v}2 1
lgpl-2.0; library general; (?:gnu )?library general public licen[cs]e {v}2(?: 0)?
lgpl-3.0; lgpl; lgpl {v}3(?: 0)?
lgpl-2.1; lgpl; lgpl {v}2 1
lgpl-3.0; lgplv3; lgplv3
lgpl-2.1; lgplv2; lgplv2 1
gpl-3.0; gnu general; gnu general public licen[cs]e (?:gpl )?{v}3(?: 0)?
gpl-2.0; gnu general; gnu general public licen[cs]e (?:gpl )?{v}2(?: 0)?
gpl-1.0; gnu general; gnu general public licen[cs]e (?:gpl )?{v}1(?: 0)?
gpl-3.0; gnu version; version 3 of the gnu general public licen[cs]e
gpl-2.0; gnu version; version 2 of the gnu general public licen[cs]e
gpl-3.0; gpl; gpl {v}3(?: 0)?
gpl-2.0; gpl; gpl {v}2(?: 0)?
gpl-3.0; gplv3; gplv3
gpl-2.0; gplv2; gplv2
gfdl-1.3; gnu documentation; gnu free documentation licen[cs]e {v}1 3
gfdl-1.2; gnu documentation; gnu free documentation licen[cs]e {v}1 2
apache-2.0; apache; apache (?:software )?licen[cs]e {v}2(?: 0)?
apache-2.0; apache; apache {v}2(?: 0)? licen[cs]ed?
apache-1.1; apache; apache (?:software )?licen[cs]e {v}1 1
mit-0; mit attribution; mit no attribution
0bsd; bsd zero; zero clause bsd|bsd zero clause
bsd-2-clause; bsd clause; bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause; bsd simplified; simplified bsd licen[cs]e
bsd-2-clause; freebsd; freebsd licen[cs]e
bsd-3-clause; bsd clause; bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause; bsd; (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause; bsd; bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[cs]e
mpl-2.0; mozilla; mozilla public licen[cs]e {v}2(?: 0)?
mpl-1.1; mozilla; mozilla public licen[cs]e {v}1 1
mpl-2.0; mpl; mpl {v}2 0
mpl-1.1; mpl; mpl {v}1 1
epl-2.0; eclipse; eclipse public licen[cs]e {v}2(?: 0)?
epl-1.0; eclipse; eclipse public licen[cs]e {v}1(?: 0)?
cddl-1.1; cddl; cddl {v}1 1
cddl-1.0; cddl; cddl {v}1 0
eupl-1.2; eupl; eupl {v}1 2
eupl-1.1; eupl; eupl {v}1 1
artistic-2.0; artistic; artistic licen[cs]e {v}2 0
artistic-1.0; artistic; artistic licen[cs]e {v}1 0
afl-3.0; academic; academic free licen[cs]e {v}3 0
osl-3.0; software open; open software licen[cs]e {v}3 0
ecl-2.0; educational; educational community licen[cs]e {v}2 0
bsl-1.0; boost; boost software licen[cs]e {v}1 0
busl-1.1; business source; business source licen[cs]e {v}1 1
sspl-1.0; server public; server side public licen[cs]e {v}1(?: 0)?
elastic-2.0; elastic; elastic licen[cs]e {v}2(?: 0)?
ofl-1.1; font open; (?:sil )?open font licen[cs]e {v}1 1
lppl-1.3; latex; latex project public licen[cs]e (?:either )?{v}1 3[abc]?
cecill-b; cecill; cecill b
cecill-c; cecill; cecill c
odbl-1.0; odbl; odbl {v}1 0
cdla-permissive; cdla; cdla permissive {v}[12] 0
cdla-sharing; cdla; cdla sharing {v}1 0
cc0-1.0; cc0; cc0 {v}1 0(?: universal)?
cc-by-nc-nd-4.0; cc nc; cc by nc nd {v}4 0
cc-by-nc-nd-3.0; cc nc; cc by nc nd {v}3 0
cc-by-nc-sa-4.0; cc nc; cc by nc sa {v}4 0
cc-by-nc-sa-3.0; cc nc; cc by nc sa {v}3 0
cc-by-nc-4.0; cc nc; cc by nc {v}4 0
cc-by-nc-3.0; cc nc; cc by nc {v}3 0
cc-by-nd-4.0; cc; cc by nd {v}4 0
cc-by-nd-3.0; cc; cc by nd {v}3 0
cc-by-sa-4.0; cc; cc by sa {v}4 0
cc-by-sa-3.0; cc; cc by sa {v}3 0
cc-by-sa-2.5; cc; cc by sa {v}2 5
cc-by-4.0; cc; cc by {v}4 0
cc-by-3.0; cc; cc by {v}3 0
cc-by-2.0; cc; cc by {v}2 0
cc-by-4.0; commons attribution; creative commons attribution (?:licen[cs]e )?{v}4 0
cc-by-3.0; commons attribution; creative commons attribution (?:licen[cs]e )?{v}3 0
cc-by-sa-4.0; attribution; (?:creative commons )?attribution share ?alike (?:licen[cs]e )?{v}4 0
cc-by-sa-3.0; attribution; (?:creative commons )?attribution share ?alike (?:licen[cs]e )?{v}3 0
cc-by-nc-4.0; attribution; (?:creative commons )?attribution non ?commercial {v}4 0
"""

_WORDING_TABLE = """
agpl-3.0; affero foundation; affero general public license as published by {gap}version 3
lgpl-3.0; lesser foundation; lesser general public license as published by {gap}version 3
lgpl-2.1; lesser foundation; lesser general public license as published by {gap}version 2 1
gpl-3.0; gnu foundation; gnu general public license as published by {gap}version 3
gpl-2.0; gnu foundation; gnu general public license as published by {gap}version 2
gpl-3.0; copyleft; gnu general public license is a free copyleft license for software
gfdl; invariant; with no invariant sections (?:with )?no front cover texts
fsfap; royalty; with or without modification are permitted in any medium without royalty
classpath-exception; classpath; subject to the classpath exception
apache-2.0; asf; licensed to the apache software foundation asf under one or more contributor
mit; hereby; permission is hereby granted free of charge to any person obtaining a copy of this
mit; substantial portions; shall be included in all copies or substantial portions of the software
bsl-1.0; obtaining organization; to any person or organization obtaining a copy of the software
ofl; obtaining font; free of charge to any person obtaining a copy of the font software
isc; hereby fee; distribute this software for any purpose with or without fee is hereby granted
hpnd; hereby fee; its documentation for any purpose and without fee is hereby granted
postgresql; hereby agreement; without fee and without a written agreement is hereby granted
bsd; binary; redistribution and use in source and binary forms with or without modification
bsd-3-clause; endorse promote; be used to endorse or promote products derived from this software
bsd-4-clause; mentioning; all advertising materials mentioning features or use of this software
zlib; misrepresented; the origin of this software must not be misrepresented
mpl-2.0; mpl; if a copy of the mpl was not distributed with this file
mpl-2.0; incompatible secondary; source code form is incompatible with secondary licenses
epl; eclipse accompanying; accompanying materials are made available under the terms of the eclipse
cddl; cddl header; include this cddl header in each file
artistic; perl itself; under the same terms as perl itself
openssl; openssl toolkit; developed by the openssl project for use in the openssl toolkit
unlicense; unencumbered; this is free and unencumbered software released into the public domain
cc0; waived neighboring; has waived all copyright and related or neighboring rights
json; evil; the software shall be used for good not evil
beerware; beer stuff; you think this stuff is worth it you can buy me a beer in return
blessing; blessing; in place of a legal notice here is a blessing
proprietary; unauthorized; unauthorized (?:copying|reproduction) {gap}is (?:strictly )?prohibited
proprietary; reproduced; no part of this (?:publication|book|document|work) may be reproduced
"""

_DECLARATION_TABLE = """
apache-2.0; spdx; spdx license identifier apache 2 0
mit-0; spdx; spdx license identifier mit 0
mit; spdx; spdx license identifier mit
agpl-3.0; spdx; spdx license identifier agpl 3 0
lgpl-3.0; spdx; spdx license identifier lgpl 3 0
lgpl-2.1; spdx; spdx license identifier lgpl 2 1
gpl-3.0; spdx; spdx license identifier gpl 3 0
gpl-2.0; spdx; spdx license identifier gpl 2 0
bsd-2-clause; spdx; spdx license identifier bsd 2 clause
bsd-3-clause; spdx; spdx license identifier bsd 3 clause
0bsd; spdx; spdx license identifier 0bsd
isc; spdx; spdx license identifier isc
mpl-2.0; spdx; spdx license identifier mpl 2 0
epl-2.0; spdx; spdx license identifier epl 2 0
bsl-1.0; spdx; spdx license identifier bsl 1 0
busl-1.1; spdx; spdx license identifier busl 1 1
zlib; spdx; spdx license identifier zlib
unlicense; spdx; spdx license identifier unlicense
cc0-1.0; spdx; spdx license identifier cc0 1 0
apache-2.0; apache org; apache org licenses license 2 0
agpl; gnu org; gnu org licenses agpl
lgpl; gnu org; gnu org licenses (?:old licenses )?lgpl
gpl; gnu org; gnu org (?:licenses|copyleft) (?:old licenses )?gpl
gfdl; gnu org; gnu org (?:licenses|copyleft) fdl
mit; opensource; opensource org licenses? mit
isc; opensource; opensource org licenses? isc
bsd-2-clause; opensource; opensource org licenses? bsd 2 clause
bsd-3-clause; opensource; opensource org licenses? bsd 3 clause
mpl-2.0; mozilla org; mozilla org (?:en us )?mpl 2 0
epl-2.0; eclipse org; eclipse org legal epl (?:2 0|v20)
epl-1.0; eclipse org; eclipse org legal epl v10
bsl-1.0; boost org; boost org license 1 0 txt
unlicense; unlicense org; unlicense org
odbl; opendatacommons; opendatacommons org licenses odbl
cc-by-nc-nd; creativecommons; creativecommons org licenses by nc nd
cc-by-nc-sa; creativecommons; creativecommons org licenses by nc sa
cc-by-nc; creativecommons; creativecommons org licenses by nc
cc-by-nd; creativecommons; creativecommons org licenses by nd
cc-by-sa; creativecommons; creativecommons org licenses by sa
cc-by; creativecommons; creativecommons org licenses by
cc0-1.0; creativecommons; creativecommons org publicdomain zero 1 0
public-domain; creativecommons; creativecommons org publicdomain mark
"""


def _parse_signatures(priority: Priority, table: str) -> list[Signature]:
    table = table.replace("{v}", "(?:version |ver |v ?)?").replace(
        "{gap}", "(?:[^ ]+ ){0,12}?"
    )
    rows = (line.split("; ") for line in table.strip().splitlines())
    return [
        Signature(label, priority, tuple(keywords.split()), pattern)
        for label, keywords, pattern in rows
    ]


SIGNATURES = (
    *_parse_signatures(Priority.DECLARATION, _DECLARATION_TABLE),
    *_parse_signatures(Priority.WORDING, _WORDING_TABLE),
    *_parse_signatures(Priority.VERSION, _VERSION_TABLE),
    *_parse_signatures(Priority.NAME, _NAME_TABLE),
    *_parse_signatures(Priority.BASE, _BASE_TABLE),
)
