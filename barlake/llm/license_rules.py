"""Signatures of software, content and data licences.

One rule per line: priority, label, keyword and pattern. A text without any of
the keywords is not looked at, and a pattern is only tried on texts that hold
its longest fixed word. In a pattern a
space stands for any run of characters other than letters and digits, so line
breaks and comment marks inside a notice do no harm. Priority 3 marks an exact
version or identifier, 2 a named licence, 1 a general remark.
"""

from __future__ import annotations

import re
from typing import NamedTuple

RULES_TEXT = """
3 mit             licen      licensed under (?:the )?(?:terms of the )?mit
3 mit             licen      released under (?:the )?mit license
3 mit             licen      spdx license identifier mit
3 mit             licen      opensource org licenses mit
3 mit             permission permission is hereby granted free of charge to any person obtaining a copy
3 mit-0           licen      mit no attribution license
3 mit-0           licen      spdx license identifier mit 0
2 mit             licen      mit licen[cs]e
2 mit             licen      expat licen[cs]e
2 x11             licen      x11 licen[cs]e
3 apache-2.0      licen      apache licen[cs]e (?:version )?v?2(?: 0)?
3 apache-2.0      licen      apache 2(?: 0)? licen[cs]e
3 apache-2.0      licen      apache org licenses license 2 0
3 apache-2.0      licen      spdx license identifier apache 2 0
3 apache-1.1      licen      apache (?:software )?licen[cs]e version 1 1
3 apache-1.0      licen      apache (?:software )?licen[cs]e version 1 0
2 apache          licen      apache (?:software )?licen[cs]e
3 gpl-3.0         licen      general public licen[cs]e (?:version |v)?3(?: 0)?
3 gpl-3.0         gpl        gpl v?3(?: 0)?
3 gpl-3.0         licen      either version 3 of the license or at your option any later version
3 gpl-3.0         licen      gnu org licenses gpl 3 0
3 gpl-2.0         licen      general public licen[cs]e (?:version |v)?2(?: 0)?
3 gpl-2.0         gpl        gpl v?2(?: 0)?
3 gpl-2.0         licen      either version 2 of the license or at your option any later version
3 gpl-2.0         licen      gnu org licenses (?:old licenses )?gpl 2 0
3 gpl-1.0         licen      general public licen[cs]e (?:version |v)?1(?: 0)?
2 gpl             licen      (?:gnu )?general public licen[cs]e
2 gpl             gpl        gnu gpl
2 gpl             redistribut this program is free software you can redistribute it
3 lgpl-3.0        licen      lesser general public licen[cs]e (?:version |v)?3(?: 0)?
3 lgpl-3.0        gpl        lgpl v?3(?: 0)?
3 lgpl-2.1        licen      lesser general public licen[cs]e (?:version |v)?2 1
3 lgpl-2.1        gpl        lgpl v?2 1
3 lgpl-2.0        licen      library general public licen[cs]e (?:version |v)?2(?: 0)?
3 lgpl            licen      (?:gnu )?(?:lesser|library) general public licen[cs]e
2 lgpl            gpl        lgpl
3 agpl-3.0        licen      affero general public licen[cs]e (?:version |v)?3(?: 0)?
3 agpl-3.0        gpl        agpl v?3(?: 0)?
3 agpl            licen      (?:gnu )?affero general public licen[cs]e
2 agpl            gpl        agpl
3 gfdl-1.3        licen      free documentation licen[cs]e version 1 3
3 gfdl-1.2        licen      free documentation licen[cs]e version 1 2
3 gfdl-1.1        licen      free documentation licen[cs]e version 1 1
2 gfdl            licen      (?:gnu )?free documentation licen[cs]e
3 bsd-2-clause    licen      (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) licen[cs]e
3 bsd-2-clause    licen      spdx license identifier bsd 2 clause
3 bsd-3-clause    licen      (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd) licen[cs]e
3 bsd-3-clause    licen      spdx license identifier bsd 3 clause
3 bsd-3-clause    permission neither the name of(?: [a-z0-9]+){1,60}? may be used to endorse or promote products
3 bsd-4-clause    licen      (?:bsd 4 clause|4 clause bsd|original bsd) licen[cs]e
3 bsd-4-clause    software   all advertising materials mentioning features or use of this software
3 0bsd            licen      (?:zero clause bsd|bsd zero clause|0bsd) licen[cs]e
2 bsd             licen      bsd(?: style)? licen[cs]e
2 bsd             redistribut redistribution and use in source and binary forms
3 mpl-2.0         licen      mozilla public licen[cs]e (?:version |v)?2 0
3 mpl-2.0         licen      mozilla org mpl 2 0
3 mpl-1.1         licen      mozilla public licen[cs]e (?:version |v)?1 1
3 mpl-1.0         licen      mozilla public licen[cs]e (?:version |v)?1 0
2 mpl             licen      mozilla public licen[cs]e
3 epl-2.0         licen      eclipse public licen[cs]e (?:version |v)?2 0
3 epl-1.0         licen      eclipse public licen[cs]e (?:version |v)?1 0
2 epl             licen      eclipse public licen[cs]e
2 edl-1.0         licen      eclipse distribution licen[cs]e
3 cddl-1.1        licen      common development and distribution licen[cs]e (?:version |v)?1 1
3 cddl-1.0        licen      common development and distribution licen[cs]e (?:version |v)?1 0
2 cddl            licen      common development and distribution licen[cs]e
2 cpl-1.0         licen      common public licen[cs]e
2 ipl-1.0         licen      ibm public licen[cs]e
3 eupl-1.2        licen      european union public licen[cs]e (?:version |v )?1 2
3 eupl-1.1        licen      european union public licen[cs]e (?:version |v )?1 1
2 eupl            licen      european union public licen[cs]e
2 isc             licen      isc licen[cs]e
3 isc             permission permission to use copy modify and or distribute this software for any purpose
2 zlib            licen      zlib(?: libpng)? licen[cs]e
3 zlib            software   this software is provided as is without any express or implied warranty in no event will the authors be held liable
2 libpng          licen      libpng licen[cs]e
3 bsl-1.0         licen      boost software licen[cs]e (?:version )?1 0
2 bsl-1.0         licen      boost software licen[cs]e
3 artistic-2.0    licen      artistic licen[cs]e (?:version )?2 0
3 artistic-1.0    licen      artistic licen[cs]e (?:version )?1 0
2 artistic        licen      artistic licen[cs]e
2 artistic        software   same terms as perl itself
3 php-3.01        licen      php licen[cs]e (?:version )?3 01
3 php-3.0         licen      php licen[cs]e (?:version )?3 0
2 php             licen      php licen[cs]e
2 psf-2.0         licen      python software foundation licen[cs]e
2 psf-2.0         licen      psf licen[cs]e agreement
2 ruby            licen      ruby licen[cs]e
2 wtfpl           licen      do what the f.{1,4} you want to public licen[cs]e
2 wtfpl           licen      wtfpl licen[cs]e
3 unlicense       licen      the unlicense
3 unlicense       software   this is free and unencumbered software released into the public domain
2 beerware        licen      beer ware licen[cs]e
2 json            software   the software shall be used for good not evil
3 cc0-1.0         creative   creative commons (?:zero|cc0)(?: v?1 0)?
3 cc0-1.0         creative   creativecommons org publicdomain zero 1 0
3 cc0-1.0         licen      cc0(?: 1 0)? (?:universal|licen[cs]e)
3 cc-by-4.0       creative   creative commons attribution 4 0
3 cc-by-4.0       creative   creativecommons org licenses by 4 0
3 cc-by-4.0       licen      under (?:a )?cc by 4 0
3 cc-by-3.0       creative   creative commons attribution 3 0
3 cc-by-3.0       creative   creativecommons org licenses by 3 0
3 cc-by-3.0       licen      under (?:a )?cc by 3 0
3 cc-by-2.0       creative   creativecommons org licenses by 2 0
3 cc-by-sa-4.0    creative   creative commons attribution share ?alike 4 0
3 cc-by-sa-4.0    creative   creativecommons org licenses by sa 4 0
3 cc-by-sa-4.0    licen      under (?:a )?cc by sa 4 0
3 cc-by-sa-3.0    creative   creative commons attribution share ?alike 3 0
3 cc-by-sa-3.0    creative   creativecommons org licenses by sa 3 0
3 cc-by-sa-3.0    licen      under (?:a )?cc by sa 3 0
3 cc-by-nc-4.0    creative   creative commons attribution non ?commercial 4 0
3 cc-by-nc-4.0    creative   creativecommons org licenses by nc 4 0
3 cc-by-nc-4.0    licen      under (?:a )?cc by nc 4 0
3 cc-by-nc-3.0    creative   creativecommons org licenses by nc 3 0
3 cc-by-nc-3.0    licen      under (?:a )?cc by nc 3 0
3 cc-by-nd-4.0    creative   creative commons attribution no ?derivatives 4 0
3 cc-by-nd-4.0    creative   creativecommons org licenses by nd 4 0
3 cc-by-nd-4.0    licen      under (?:a )?cc by nd 4 0
3 cc-by-nc-sa-4.0 creative   creative commons attribution non ?commercial share ?alike 4 0
3 cc-by-nc-sa-4.0 creative   creativecommons org licenses by nc sa 4 0
3 cc-by-nc-sa-4.0 licen      under (?:a )?cc by nc sa 4 0
3 cc-by-nc-sa-3.0 creative   creativecommons org licenses by nc sa 3 0
3 cc-by-nc-nd-4.0 creative   creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0
3 cc-by-nc-nd-4.0 creative   creativecommons org licenses by nc nd 4 0
3 cc-by-nc-nd-4.0 licen      under (?:a )?cc by nc nd 4 0
2 cc-by-nc-sa     licen      cc by nc sa
2 cc-by-nc-nd     licen      cc by nc nd
2 cc-by-nc        licen      cc by nc
2 cc-by-nd        licen      cc by nd
2 cc-by-sa        licen      cc by sa
2 cc-by           licen      cc by
1 cc              creative   creative commons(?: licen[cs]e)?
3 ofl-1.1         licen      sil open font licen[cs]e (?:version )?1 1
2 ofl             licen      (?:sil )?open font licen[cs]e
2 ubuntu-font     licen      ubuntu font licen[cs]e
2 bitstream-vera  copyright  bitstream vera is a trademark
3 odbl-1.0        licen      open (?:data commons open )?database licen[cs]e
3 odc-by-1.0      licen      open data commons attribution licen[cs]e
3 pddl-1.0        licen      public domain dedication and licen[cs]e
3 ogl-uk-3.0      licen      open government licen[cs]e v3 0
2 ogl-uk          licen      open government licen[cs]e
2 etalab-2.0      licen      licence ouverte
3 ms-pl           licen      microsoft public licen[cs]e
3 ms-rl           licen      microsoft reciprocal licen[cs]e
3 sspl-1.0        licen      server side public licen[cs]e
3 busl-1.1        licen      business source licen[cs]e(?: 1 1)?
3 elastic-2.0     licen      elastic licen[cs]e (?:version )?2 0
2 elastic         licen      elastic licen[cs]e
2 commons-clause  licen      commons clause licen[cs]e
3 polyform-nc-1.0 licen      polyform noncommercial licen[cs]e
3 polyform-sb-1.0 licen      polyform small business licen[cs]e
2 openssl         licen      openssl licen[cs]e
2 openssl         software   software developed by the openssl project
2 icu             licen      icu licen[cs]e
2 unicode         licen      unicode (?:dfs |data files and software )?licen[cs]e
2 ncsa            licen      (?:university of illinois )?ncsa open source licen[cs]e
2 curl            licen      curl licen[cs]e
2 afl-3.0         licen      academic free licen[cs]e
2 osl-3.0         licen      open software licen[cs]e
2 apsl-2.0        licen      apple public source licen[cs]e
2 qpl-1.0         licen      q public licen[cs]e
2 sleepycat       licen      sleepycat licen[cs]e
2 postgresql      licen      postgresql licen[cs]e
2 vim             licen      vim licen[cs]e
2 w3c             licen      w3c software (?:notice and )?licen[cs]e
2 zpl-2.1         licen      zope public licen[cs]e
2 lppl-1.3c       licen      latex project public licen[cs]e
2 cecill-b        licen      cecill b licen[cs]e
2 cecill-c        licen      cecill c licen[cs]e
2 cecill          licen      cecill(?: free software)? licen[cs]e
2 ijg             software   work of the independent jpeg group
2 imagemagick     licen      imagemagick licen[cs]e
2 ftl             licen      freetype (?:project )?licen[cs]e
2 hpnd            licen      historical permission notice and disclaimer
2 ntp             licen      ntp licen[cs]e
2 miros           licen      miros licen[cs]e
3 mulanpsl-2.0    licen      mulan permissive software licen[cs]e v(?:ersion )?2
2 blueoak-1.0.0   licen      blue oak model licen[cs]e
2 upl-1.0         licen      universal permissive licen[cs]e
2 tapr-ohl        licen      tapr open hardware licen[cs]e
2 cern-ohl        licen      cern open hardware licen[cs]e
2 llama-3         licen      llama 3(?: [0-9])? community licen[cs]e
2 llama-2         licen      llama 2 community licen[cs]e
2 openrail-m      licen      open ?rail m licen[cs]e
2 bigscience-rail licen      bigscience (?:open )?rail licen[cs]e
1 public-domain   domain     (?:in|into|to) the public domain
1 proprietary     copyright  proprietary and confidential
1 proprietary     reserved   all rights reserved
1 copyright       copyright  copyright (?:c )?(?:19|20)[0-9]{2}
1 other-license   licen      (?:licensed|released|distributed|available) under (?:the |a )?[a-z0-9]{1,40}(?: [a-z0-9]{1,40}){0,4}? licen[cs]e
1 other-license   licen      spdx license identifier [a-z0-9]{1,40}
"""


class Rule(NamedTuple):
    """One signature; a lower ``place`` wins between equal detections."""

    place: int
    priority: int
    label: str
    keyword: str
    literal: str
    pattern: str


def fixed_word(pattern: str, keyword: str) -> str:
    """The longest word that every match of a pattern contains, other than its keyword."""
    fixed = re.sub(r"\(\?:[^()]*\)\??|\[[^]]*\](?:\{[0-9,]*\}|\?)?|\.\{[0-9,]*\}", " ", pattern)
    words = [word for word in re.findall(r"[a-z0-9]+", fixed) if not word.startswith(keyword)]
    return max(words, key=len, default=keyword)


def parse_rules(text: str = RULES_TEXT) -> list[Rule]:
    """Read a rule table; patterns only match whole words."""
    rules = []
    for place, line in enumerate(filter(None, map(str.strip, text.splitlines()))):
        priority, label, keyword, pattern = line.split(None, 3)
        literal = fixed_word(pattern, keyword)
        pattern = pattern.replace(" ?", "[^a-z0-9]?").replace(" ", "[^a-z0-9]++")
        rules.append(Rule(place, int(priority), label, keyword, literal, f"(?<![a-z0-9])(?:{pattern})(?![a-z0-9])"))
    return rules
