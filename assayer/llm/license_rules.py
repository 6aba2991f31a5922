"""Signatures of licenses, strongest first.

A line holds a label, the word that a text must have before the rule is tried, and a
pattern. Patterns read a text's words in lower case with one space between them, start with
a plain word, and match whole words; ``3.0`` is the two words ``3 0``. In angle brackets
stands a version number, which may follow "version" or "v".
"""

from __future__ import annotations

import re

#: A version, a tag or wording that only one license has.
EXACT = r"""
agpl-3.0-or-later     affero   gnu affero general public license<3>(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?
agpl-3.0              affero   gnu affero general public license<3>
agpl-1.0              affero   affero general public license<1>
lgpl-3.0-or-later     lesser   gnu lesser general public license<3>(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?
lgpl-2.1-or-later     lesser   gnu lesser general public license<2.1>(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?
lgpl-3.0              lesser   gnu lesser general public license<3>
lgpl-2.1              lesser   gnu lesser general public license<2.1>
lgpl-2.0              library  gnu library general public license<2>
gpl-3.0-or-later      general  gnu general public license<3>(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?
gpl-2.0-or-later      general  gnu general public license<2>(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?
gpl-3.0-or-later      version  either version 3(?: 0)? of the license or(?: at your option)? any later version
gpl-2.0-or-later      version  either version 2(?: 0)? of the license or(?: at your option)? any later version
gpl-3.0               general  gnu general public license<3>
gpl-2.0               general  gnu general public license<2>
gpl-1.0               general  gnu general public license<1>
gfdl-1.3              documentation  gnu free documentation license<1.3>
gfdl-1.2              documentation  gnu free documentation license<1.2>
gfdl-1.1              documentation  gnu free documentation license<1.1>
apache-2.0            apache   apache(?: software)? license<2>
apache-1.1            apache   apache(?: software)? license<1.1>
apache-1.0            apache   apache(?: software)? license<1>
apache-2.0            apache   www apache org licenses license 2 0
mpl-2.0               mozilla  mozilla public license<2>
mpl-1.1               mozilla  mozilla public license<1.1>
mpl-1.0               mozilla  mozilla public license<1>
mpl-2.0               mozilla  mozilla org mpl 2 0
epl-2.0               eclipse  eclipse public license<2>
epl-1.0               eclipse  eclipse public license<1>
cddl-1.1              distribution  common development and distribution license<1.1>
cddl-1.0              distribution  common development and distribution license<1>
cpl-1.0               common   common public license<1>
cpal-1.0              attribution  common public attribution license<1>
eupl-1.2              european european union public license<1.2>
eupl-1.1              european european union public license<1.1>
osl-3.0               open     open software license<3>
afl-3.0               academic academic free license<3>
afl-2.1               academic academic free license<2.1>
artistic-2.0          artistic artistic license<2>
artistic-1.0          artistic artistic license<1>
bsl-1.0               boost    boost software license<1>
ofl-1.1               font     sil open font license<1.1>
ofl-1.0               font     sil open font license<1>
lppl-1.3c             latex    latex project public license<1.3c>
python-2.0            python   python software foundation license<2>
zpl-2.1               zope     zope public license<2.1>
php-3.01              php      php license<3.01>
nasa-1.3              nasa     nasa open source agreement<1.3>
ecl-2.0               educational educational community license<2>
upl-1.0               universal universal permissive license<1>
sspl-1.0              server   server side public license<1>
busl-1.1              business business source license<1.1>
elastic-2.0           elastic  elastic license<2>
polyform-nc-1.0       polyform polyform noncommercial license<1>
cecill-2.1            cecill   cecill free software license agreement<2.1>
odbl-1.0              database open data commons open database license<1>
odc-by-1.0            attribution  open data commons attribution license<1>
pddl-1.0              dedication open data commons public domain dedication and license<1>
bsd-4-clause          bsd      bsd 4 clause
bsd-3-clause          bsd      bsd 3 clause
bsd-2-clause          bsd      bsd 2 clause
bsd-0-clause          bsd      bsd 0 clause
bsd-4-clause          clause   four clause bsd
bsd-3-clause          clause   three clause bsd
bsd-2-clause          clause   two clause bsd
bsd-4-clause          bsd      original bsd license
bsd-3-clause          bsd      new bsd license
bsd-3-clause          bsd      modified bsd license
bsd-2-clause          bsd      simplified bsd license
bsd-2-clause          freebsd  freebsd license
cc0-1.0               cc0      cc0(?: universal)?<1>(?: universal)?
cc-by-nc-nd-4.0       cc       cc by nc nd<4>
cc-by-nc-nd-3.0       cc       cc by nc nd<3>
cc-by-nc-sa-4.0       cc       cc by nc sa<4>
cc-by-nc-sa-3.0       cc       cc by nc sa<3>
cc-by-nc-4.0          cc       cc by nc<4>
cc-by-nc-3.0          cc       cc by nc<3>
cc-by-nd-4.0          cc       cc by nd<4>
cc-by-nd-3.0          cc       cc by nd<3>
cc-by-sa-4.0          cc       cc by sa<4>
cc-by-sa-3.0          cc       cc by sa<3>
cc-by-sa-2.5          cc       cc by sa<2.5>
cc-by-4.0             cc       cc by<4>
cc-by-3.0             cc       cc by<3>
cc-by-2.5             cc       cc by<2.5>
cc-by-2.0             cc       cc by<2>
cc-by-nc-nd-4.0       noncommercial  creative commons attribution noncommercial noderivatives<4>
cc-by-nc-nd-4.0       non      creative commons attribution non commercial no derivatives<4>
cc-by-nc-sa-4.0       noncommercial  creative commons attribution noncommercial sharealike<4>
cc-by-nc-sa-4.0       non      creative commons attribution non commercial share alike<4>
cc-by-nc-4.0          noncommercial  creative commons attribution noncommercial<4>
cc-by-nc-4.0          non      creative commons attribution non commercial<4>
cc-by-nd-4.0          noderivatives  creative commons attribution noderivatives<4>
cc-by-sa-4.0          sharealike  creative commons attribution sharealike<4>
cc-by-sa-4.0          share    creative commons attribution share alike<4>
cc-by-sa-3.0          sharealike  creative commons attribution sharealike<3>
cc-by-4.0             creative creative commons attribution<4>
cc-by-3.0             creative creative commons attribution<3>
cc-by-4.0             creativecommons  creativecommons org licenses by 4 0
cc-by-3.0             creativecommons  creativecommons org licenses by 3 0
cc-by-sa-4.0          creativecommons  creativecommons org licenses by sa 4 0
cc-by-sa-3.0          creativecommons  creativecommons org licenses by sa 3 0
cc-by-nc-4.0          creativecommons  creativecommons org licenses by nc 4 0
cc-by-nd-4.0          creativecommons  creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0       creativecommons  creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0       creativecommons  creativecommons org licenses by nc nd 4 0
cc0-1.0               creativecommons  creativecommons org publicdomain zero 1 0
gpl-3.0-or-later      spdx     spdx license identifier gpl 3 0 or later
gpl-3.0               spdx     spdx license identifier gpl 3 0(?: only)?
gpl-2.0-or-later      spdx     spdx license identifier gpl 2 0 or later
gpl-2.0               spdx     spdx license identifier gpl 2 0(?: only)?
lgpl-3.0-or-later     spdx     spdx license identifier lgpl 3 0 or later
lgpl-3.0              spdx     spdx license identifier lgpl 3 0(?: only)?
lgpl-2.1-or-later     spdx     spdx license identifier lgpl 2 1 or later
lgpl-2.1              spdx     spdx license identifier lgpl 2 1(?: only)?
agpl-3.0-or-later     spdx     spdx license identifier agpl 3 0 or later
agpl-3.0              spdx     spdx license identifier agpl 3 0(?: only)?
apache-2.0            spdx     spdx license identifier apache 2 0
mpl-2.0               spdx     spdx license identifier mpl 2 0
epl-2.0               spdx     spdx license identifier epl 2 0
bsd-3-clause          spdx     spdx license identifier bsd 3 clause
bsd-2-clause          spdx     spdx license identifier bsd 2 clause
bsl-1.0               spdx     spdx license identifier bsl 1 0
cc0-1.0               spdx     spdx license identifier cc0 1 0
isc                   spdx     spdx license identifier isc
mit                   spdx     spdx license identifier mit
mit-0                 spdx     spdx license identifier mit 0
unlicense             spdx     spdx license identifier unlicense
wtfpl                 spdx     spdx license identifier wtfpl
zlib                  spdx     spdx license identifier zlib
mit                   granted  permission is hereby granted free of charge to any person obtaining a copy of this software
isc                   fee      permission to use copy modify and or distribute this software for any purpose with or without fee
bsd                   redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause          endorse  neither the name of(?: [^ ]+){1,8} may be used to endorse or promote products
bsd-4-clause          advertising  all advertising materials mentioning features or use of this software must display
zlib                  misrepresented  the origin of this software must not be misrepresented
zlib                  altered  altered source versions must be plainly marked as such
gpl                   redistribute  you can redistribute it and or modify it under the terms of the gnu general public license
lgpl                  redistribute  you can redistribute it and or modify it under the terms of the gnu lesser general public license
agpl                  redistribute  you can redistribute it and or modify it under the terms of the gnu affero general public license
unlicense             unencumbered  this is free and unencumbered software released into the public domain
mpl-2.0               mozilla  this source code form is subject to the terms of the mozilla public license v 2 0
wtfpl                 fuck     do what the fuck you want to public license
beerware              beer     you can buy me a beer in return
"""

#: A license's name without its version.
NAMED = r"""
gpl                   gnu      gnu general public license
gpl                   gnu      gnu gpl
lgpl                  lesser   gnu lesser general public license
lgpl                  lesser   lesser general public license
lgpl                  library  gnu library general public license
lgpl                  lgpl     gnu lgpl
agpl                  affero   gnu affero general public license
agpl                  agpl     gnu agpl
gfdl                  documentation  gnu free documentation license
apache                apache   apache license
apache                apache   apache software license
apache                apache   apache licensed
mit                   license  mit license
mit                   licensed mit licensed
mit                   expat    expat license
mit-0                 attribution  mit no attribution
x11                   x11      x11 license
isc                   isc      isc license
isc                   consortium  internet systems consortium license
bsd                   bsd      bsd license
bsd                   bsd      bsd licensed
bsd                   bsd      bsd style license
bsd                   berkeley berkeley software distribution license
mpl                   mozilla  mozilla public license
epl                   eclipse  eclipse public license
cddl                  distribution  common development and distribution license
cpl                   common   common public license
ipl                   ibm      ibm public license
spl                   sun      sun public license
npl                   netscape netscape public license
qpl                   public   q public license
apsl                  apple    apple public source license
ms-pl                 microsoft  microsoft public license
ms-rl                 microsoft  microsoft reciprocal license
eupl                  european european union public license
osl                   open     open software license
afl                   academic academic free license
artistic              artistic artistic license
perl                  perl     same terms as perl itself
boost                 boost    boost software license
zlib                  zlib     zlib license
libpng                libpng   libpng license
ofl                   font     sil open font license
ofl                   font     open font license
lppl                  latex    latex project public license
psf                   python   python software foundation license
zpl                   zope     zope public license
php                   php      php license
ruby                  ruby     ruby license
openssl               openssl  openssl license
postgresql            postgresql  postgresql license
ncsa                  ncsa     university of illinois ncsa open source license
w3c                   w3c      w3c software notice and license
unicode               unicode  unicode license agreement
ecl                   educational educational community license
upl                   universal universal permissive license
sspl                  server   server side public license
busl                  business business source license
elastic               elastic  elastic license
cecill                cecill   cecill license
odbl                  database open database license
odc-by                attribution  open data commons attribution license
unlicense             unlicense  the unlicense
cc-by                 cc       cc by
cc-by-sa              cc       cc by sa
cc-by-nd              cc       cc by nd
cc-by-nc              cc       cc by nc
cc-by-nc-sa           cc       cc by nc sa
cc-by-nc-nd           cc       cc by nc nd
cc0                   cc0      cc0
cc-by                 creative creative commons attribution
cc-by-sa              creative creative commons attribution share ?alike
cc-by-nc              creative creative commons attribution non ?commercial
cc-by-nd              creative creative commons attribution no ?derivatives
cc-by-nc-sa           creative creative commons attribution non ?commercial share ?alike
cc-by-nc-nd           creative creative commons attribution non ?commercial no ?derivatives
openrail              openrail openrail license
openrail              responsible  responsible ai license
llama                 llama    llama(?: [0-9])* community license
gemma                 gemma    gemma terms of use
"""

#: An abbreviation, or words that tell what kind of license it is but not which.
HINTED = r"""
gpl-3.0               gplv3    gplv3
gpl-2.0               gplv2    gplv2
gpl-3.0               gpl      gpl<3>
gpl-2.0               gpl      gpl<2>
lgpl-3.0              lgplv3   lgplv3
lgpl-2.1              lgpl     lgpl<2.1>
agpl-3.0              agplv3   agplv3
agpl-3.0              agpl     agpl<3>
gpl                   gpl      gpl
lgpl                  lgpl     lgpl
agpl                  agpl     agpl
apache-2.0            apache   apache<2>
creative-commons      creative creative commons
public-domain         domain   released into the public domain
public-domain         domain   in the public domain
public-domain         domain   public domain dedication
all-rights-reserved   reserved all rights reserved
all-rights-reserved   réservés tous droits réservés
all-rights-reserved   vorbehalten  alle rechte vorbehalten
all-rights-reserved   reservados todos los derechos reservados
no-redistribution     redistribute  do not redistribute
no-redistribution     permission  may not be reproduced without(?: prior)?(?: written)? permission
proprietary           proprietary  proprietary and confidential
proprietary           proprietary  proprietary license
proprietary           agreement  end user license agreement
noncommercial         commercial  for non commercial use only
noncommercial         noncommercial  for noncommercial use only
noncommercial         personal for personal use only
research-only         research for research purposes only
see-license-file      license  see the license file
see-license-file      license  see license(?: txt| md)? for details
other                 licensed licensed under(?: [^ ]+){1,6} license
other                 released released under(?: [^ ]+){1,6} license
other                 distributed distributed under(?: [^ ]+){1,6} license
"""


def _version(number: str) -> str:
    major, _, minor = number.partition(".")
    return f"(?: version)?(?: v)? v?{major}" + (f" {minor}" if minor else "(?: 0)?")


def rules() -> list[dict]:
    """All rules in order, each with its ``level`` from 3 to 1; "licence" is as good as "license"."""
    found = []
    for level, lines in ((3, EXACT), (2, NAMED), (1, HINTED)):
        for line in lines.strip().splitlines():
            label, keyword, pattern = line.split(maxsplit=2)
            pattern = re.sub("<(.+?)>", lambda m: _version(m[1]), pattern)
            rule = {"level": level, "label": label, "keyword": keyword, "pattern": pattern}
            found.append(rule)
            if re.search(r"license\b", pattern):
                british = {k: re.sub(r"license\b", "licence", rule[k]) for k in ("keyword", "pattern")}
                found.append(rule | british)
    for number, rule in enumerate(found):
        rule |= {"number": number, "first": re.match(r"[^ (]+", rule["pattern"])[0]}
        rule["pattern"] = f"^{rule['pattern']}(?![^ ])"
    return found
