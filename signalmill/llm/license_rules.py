"""Detection rules for common licenses, labelled with lower-cased SPDX identifiers where possible."""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule.

    ``pattern`` is matched against lower-case words joined by single spaces, so "GPL-2.0" becomes "gpl 2 0". It is
    evaluated only on texts containing the word ``keyword``. ``priority`` must be non-negative. A rule without a label
    is never reported, but suppresses matches contained in its span.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int = 0
    confidence: float = 0.6


def _parse_rules(priority: int, confidence: float, table: str) -> list[Rule]:
    """Parse one rule per line: label, keyword and pattern.

    ``LICENSE`` expands to either spelling of the word, and ``V_`` to an optional version prefix.
    """
    table = table.replace("LICENSE", "licen[cs]e").replace(
        "V_", "(?:version |ver |v ?)?"
    )
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(None if label == "-" else label, *fields, priority, confidence)
        for label, *fields in rows
    ]


# License families, mentioned without a version or variant.
_LICENSE_FAMILIES = """
    afl                 academic       academic free LICENSE
    agpl                affero         (?:gnu )?affero (?:general public LICENSE|gpl)
    agpl                agpl           (?:gnu )?agpl
    apache              apache         apache (?:software )?LICENSEd?
    apsl                apple          apple public source LICENSE
    artistic            artistic       (?:perl|under the) artistic LICENSE
    bsd                 bsd            bsd (?:style |like )?LICENSEd?
    cc                  commons        creative commons (?:public )?LICENSE[ds]?
    cc-by               cc             cc by
    cc-by               commons        creative commons attribution
    cddl                distribution   common development and distribution LICENSE
    cecill              cecill         cecill LICENSE|licence cecill
    cpl                 common         common public LICENSE
    epl                 eclipse        eclipse public LICENSE
    eupl                european       european union public LICENSE
    eupl                eupl           eupl
    gfdl                documentation  gnu free documentation LICENSE
    gfdl                gfdl           gfdl
    gpl                 general        (?:gnu )?general public LICENSE
    gpl                 gpl            gnu gpl|gpl LICENSEd?|under the gpl
    lgpl                lesser         (?:gnu )?lesser (?:general public LICENSE|gpl)
    lgpl                library        (?:gnu )?library general public LICENSE
    lgpl                lgpl           (?:gnu )?lgpl
    lppl                latex          latex project public LICENSE
    mit                 mit            mit (?:style )?LICENSEd?
    mpl                 mozilla        mozilla public LICENSE
    ofl                 font           (?:sil )?open font LICENSE
    ogl                 government     open government LICENSE
    osl                 software       open software LICENSE
    public-domain       domain         (?:is|are|placed|released|put) (?:in|into) the public domain
    rail                responsible    responsible ai LICENSE
"""

# Specific licenses, mentioned by full name or identifier.
_LICENSE_NAMES = """
    0bsd                0bsd           0bsd
    0bsd                zero           (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
    afl-2.1             academic       academic free LICENSE V_2 1
    afl-3.0             academic       academic free LICENSE V_3 0
    afl-3.0             afl            afl V_3 0
    agpl-3.0            affero         (?:gnu )?affero general public LICENSE V_3(?: 0)?
    agpl-3.0            agpl           (?:gnu )?agpl V_3(?: 0)?
    agpl-3.0            agplv3         (?:gnu )?agplv3
    apache-1.0          apache         apache (?:software )?LICENSE V_1 0
    apache-1.1          apache         apache (?:software )?LICENSE V_1 1
    apache-2.0          apache         apache (?:software )?LICENSE V_2(?: 0)?
    apache-2.0          apache         apache V_2(?: 0)? LICENSEd?|(?:identifier|under|LICENSE) apache 2 0
    apsl-2.0            apple          apple public source LICENSE V_2 0
    artistic-1.0        artistic       (?:perl |under the )?artistic (?:LICENSE )?V_1 0
    artistic-2.0        artistic       (?:perl |under the )?artistic (?:LICENSE )?V_2 0
    beerware            beerware       beerware
    beerware            beer           beer ware LICENSE
    blueoak-1.0.0       oak            blue oak model LICENSE
    bsd-2-clause        bsd            (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
    bsd-2-clause        simplified     simplified bsd(?: LICENSE)?
    bsd-2-clause        freebsd        freebsd LICENSE
    bsd-3-clause        bsd            (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
    bsd-3-clause        bsd            (?:new|modified|revised) bsd LICENSE
    bsd-3-clause-clear  clear          bsd 3 clause clear|clear bsd LICENSE
    bsd-4-clause        bsd            (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: LICENSE)?
    bsd-4-clause        original       original bsd LICENSE
    bsl-1.0             boost          boost software LICENSE(?: V_1 0)?
    bsl-1.0             bsl            bsl 1 0
    busl-1.1            business       business source LICENSE(?: V_1 1)?
    busl-1.1            busl           busl 1 1
    cc-by-nc            cc             cc by nc
    cc-by-nc            attribution    (?:creative commons )?attribution non ?commercial
    cc-by-nc-nd         cc             cc by nc nd
    cc-by-nc-nd         attribution    (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives?)
    cc-by-nc-sa         cc             cc by nc sa
    cc-by-nc-sa         attribution    (?:creative commons )?attribution non ?commercial share ?alike
    cc-by-nd            cc             cc by nd
    cc-by-nd            attribution    (?:creative commons )?attribution no ?deriv(?:s|atives?)
    cc-by-sa            cc             cc by sa
    cc-by-sa            attribution    (?:creative commons )?attribution share ?alike
    cc-by               namensnennung  creative commons namensnennung
    cc-by-nc            namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
    cc-by-sa            namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
    cc-by-nc            commerciale    (?:creative commons )?attribution pas d[ ’]utilisation commerciale
    cc-by-sa            partage        (?:creative commons )?attribution partage dans les mêmes conditions
    cc-by               commons        creative commons (?:atribución|reconocimiento)
    cc-by-nc            nocomercial    (?:creative commons )?(?:atribución|reconocimiento) nocomercial
    cc-by-sa            compartirigual (?:creative commons )?(?:atribución|reconocimiento) compartirigual
    cc-pdm-1.0          mark           public domain mark
    cc0-1.0             cc0            cc0(?: 1 0)?
    cc0-1.0             zero           (?:creative commons|cc) zero
    cddl-1.0            cddl           cddl V_1 0
    cddl-1.0            distribution   common development and distribution LICENSE (?:cddl )?V_1 0
    cddl-1.1            cddl           cddl V_1 1
    cdla-permissive     permissive     (?:cdla|community data LICENSE agreement) permissive
    cdla-sharing        sharing        (?:cdla|community data LICENSE agreement) sharing
    cecill-2.1          cecill         (?:licence )?cecill (?:LICENSE )?V_2 1
    cecill-b            cecill         (?:licence )?cecill b
    cecill-c            cecill         (?:licence )?cecill c
    commons-clause      commons        commons clause(?: LICENSE condition)?
    cpal-1.0            attribution    common public attribution LICENSE
    cpl-1.0             common         common public LICENSE V_1 0
    cpol-1.02           project        code project open LICENSE
    dl-de-by-2.0        datenlizenz    datenlizenz deutschland namensnennung
    dl-de-zero-2.0      datenlizenz    datenlizenz deutschland zero
    ecl-2.0             educational    educational community LICENSE(?: V_2 0)?
    efl-2.0             eiffel         eiffel forum LICENSE(?: V_2)?
    elastic-2.0         elastic        elastic LICENSE(?: V_2 0)?
    epl-1.0             eclipse        eclipse public LICENSE V_1 0
    epl-1.0             epl            epl V_1 0
    epl-2.0             eclipse        eclipse public LICENSE V_2 0
    epl-2.0             epl            epl V_2 0
    erlpl-1.1           erlang         erlang public LICENSE
    etalab-2.0          ouverte        licence ouverte(?: etalab)?(?: V_2 0)?
    eupl-1.1            eupl           eupl V_1 1
    eupl-1.2            eupl           eupl V_1 2
    eupl-1.2            european       european union public LICENSE V_1 2
    fsl                 functional     functional source LICENSE
    ftl                 freetype       freetype (?:project )?LICENSE
    gfdl-1.2            documentation  gnu free documentation LICENSE V_1 2
    gfdl-1.3            documentation  gnu free documentation LICENSE V_1 3
    gfdl-1.3            gfdl           gfdl V_1 3
    gpl-1.0             general        (?:gnu )?general public LICENSE V_1(?: 0)?
    gpl-2.0             general        (?:gnu )?general public LICENSE (?:gpl )?V_2(?: 0)?
    gpl-2.0             gpl            (?:gnu |under the )?gpl V_2(?: 0)?
    gpl-2.0             gplv2          (?:gnu )?gplv2
    gpl-3.0             general        (?:gnu )?general public LICENSE (?:gpl )?V_3(?: 0)?
    gpl-3.0             gpl            (?:gnu |under the )?gpl V_3(?: 0)?
    gpl-3.0             gplv3          (?:gnu )?gplv3
    hippocratic         hippocratic    hippocratic LICENSE
    hpnd                historical     historical permission notice and disclaimer
    ijg                 jpeg           independent jpeg group LICENSE
    imagemagick         imagemagick    imagemagick LICENSE
    ipl-1.0             ibm            ibm public LICENSE
    isc                 isc            isc LICENSEd?|identifier isc
    json                json           the json LICENSE
    lal                 art            free art LICENSE|licence art libre
    lgpl-2.0            library        (?:gnu )?library general public LICENSE V_2(?: 0)?
    lgpl-2.0            lgpl           (?:gnu )?lgpl V_2(?: 0)?
    lgpl-2.1            lesser         (?:gnu )?lesser general public LICENSE V_2 1
    lgpl-2.1            lgpl           (?:gnu )?lgpl V_2 1
    lgpl-2.1            lgplv2         (?:gnu )?lgplv2 1
    lgpl-3.0            lesser         (?:gnu )?lesser general public LICENSE V_3(?: 0)?
    lgpl-3.0            lgpl           (?:gnu )?lgpl V_3(?: 0)?
    lgpl-3.0            lgplv3         (?:gnu )?lgplv3
    libpng              libpng         libpng LICENSE
    lpl-1.02            lucent         lucent public LICENSE
    lppl-1.3c           lppl           lppl V_1 3c
    miros               miros          miros LICENSE
    mit                 expat          expat LICENSE
    mit                 mit            (?:LICENSE identifier|LICENSEd under|LICENSE) mit
    mit-0               mit            (?:LICENSE identifier |LICENSEd under |LICENSE )?mit no attribution
    mit-0               mit            (?:LICENSE identifier|LICENSEd under|LICENSE) mit 0
    mpl-1.0             mozilla        mozilla public LICENSE V_1 0
    mpl-1.1             mozilla        mozilla public LICENSE V_1 1
    mpl-1.1             mpl            mpl V_1 1
    mpl-2.0             mozilla        mozilla public LICENSE V_2(?: 0)?
    mpl-2.0             mpl            mpl V_2(?: 0)?
    ms-pl               microsoft      microsoft public LICENSE
    ms-rl               microsoft      microsoft reciprocal LICENSE
    mulanpsl-2.0        mulan          mulan (?:psl|permissive software LICENSE)(?: V_2)?
    nasa-1.3            nasa           nasa open source agreement
    ncsa                ncsa           ncsa open source LICENSE
    npl                 netscape       netscape public LICENSE
    odbl-1.0            database       open database LICENSE
    odbl-1.0            odbl           odbl
    odc-by-1.0          commons        open data commons attribution LICENSE
    odc-by-1.0          odc            odc by
    ofl-1.1             font           (?:sil )?open font LICENSE V_1 1
    ofl-1.1             ofl            ofl V_1 1
    ogl-canada-2.0      canada         open government LICENSE canada
    ogl-uk-3.0          government     open government LICENSE V_3(?: 0)?
    oldap               openldap       openldap public LICENSE
    openrail            openrail       (?:creativeml |bigscience )?openrail(?: m)?
    openssl             openssl        openssl LICENSE
    opubl-1.0           publication    open publication LICENSE
    osl-3.0             software       open software LICENSE V_3 0
    osl-3.0             osl            osl V_3 0
    pddl-1.0            dedication     public domain dedication (?:and )?LICENSE
    php-3.01            php            php LICENSE(?: V_3 01)?
    polyform-nc         polyform       polyform non ?commercial
    polyform-small      polyform       polyform small business
    postgresql          postgresql     postgresql LICENSE
    psf-2.0             python         python software foundation LICENSE
    qpl-1.0             q              q public LICENSE
    rpl                 reciprocal     reciprocal public LICENSE
    ruby                ruby           ruby LICENSE
    sleepycat           sleepycat      sleepycat (?:public )?LICENSE
    spl-1.0             sun            sun public LICENSE
    sspl-1.0            server         server side public LICENSE
    sspl-1.0            sspl           sspl(?: V_1(?: 0)?)?
    unicode             unicode        unicode (?:inc )?LICENSE(?: agreement)?
    unlicense           unlicense      unlicense
    upl-1.0             universal      universal permissive LICENSE
    vim                 vim            vim LICENSE
    w3c                 w3c            w3c (?:software|document)(?: and document)? (?:notice and )?LICENSE
    wtfpl               wtfpl          wtfpl
    x11                 x11            x11 LICENSE
    zlib                zlib           zlib (?:libpng )?LICENSE
    zpl                 zope           zope public LICENSE
"""

# Rights reservations and usage restrictions.
_RESTRICTIONS = """
    all-rights-reserved reserved       all rights reserved
    all-rights-reserved vorbehalten    alle rechte vorbehalten
    all-rights-reserved droits         tous droits r[éÉe]serv[éÉe]s
    all-rights-reserved derechos       todos los derechos reservados
    all-rights-reserved diritti        tutti i diritti (?:sono )?riservati
    all-rights-reserved direitos       todos os direitos reservados
    all-rights-reserved voorbehouden   alle rechten voorbehouden
    no-ai-training      train          (?:may|must|shall) not be used to train (?:ai|machine learning|language models)
    no-ai-training      mining         text and data mining (?:is |rights are )?(?:expressly )?(?:prohibited|reserved)
    no-redistribution   reproduced     no part of this (?:[^ ]+ ){1,3}may be reproduced
    no-redistribution   redistributed  (?:may|must) not be (?:[^ ]+ ){0,5}redistributed
    no-redistribution   prohibited     unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){1,9}prohibited
    non-commercial      only           for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only
    non-commercial      commercial     not for commercial use|commercial use is (?:prohibited|not permitted)
    proprietary         proprietary    proprietary and confidential|confidential and proprietary
    proprietary         agreement      end user LICENSE agreement
    research-only       only           for (?:academic |scientific )?research (?:use|purposes) only
"""

# Distinctive phrases from the license texts, and the URLs where they are published.
_LICENSE_TEXTS = """
    agpl-3.0            affero         gnu affero general public LICENSE as published by (?:[^ ]+ ){4,6}version 3
    apache-2.0          apache         apache org licenses license 2 0
    apache-2.0          asf            LICENSEd to the apache software foundation asf under one or more
    beerware            beer           you think this stuff is worth it you can buy me a beer
    bsd                 redistribution redistribution and use in source and binary forms
    bsd-3-clause        endorse        neither the name of (?:[^ ]+ ){1,20}may be used to endorse or promote
    bsd-4-clause        advertising    all advertising materials mentioning features or use of this software
    bsl-1.0             organization   hereby granted free of charge to any person or organization obtaining
    bsl-1.0             boost          boost org license 1 0
    cc-by               creativecommons creativecommons org licenses by
    cc-by-nc            creativecommons creativecommons org licenses by nc
    cc-by-nc-nd         creativecommons creativecommons org licenses by nc nd
    cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa
    cc-by-nd            creativecommons creativecommons org licenses by nd
    cc-by-sa            creativecommons creativecommons org licenses by sa
    cc-pdm-1.0          creativecommons creativecommons org publicdomain mark
    cc0-1.0             creativecommons creativecommons org publicdomain zero
    cc0-1.0             waived         has waived all copyright and related or neighbou?ring rights
    epl-1.0             eclipse        eclipse org legal epl v10
    epl-2.0             eclipse        eclipse org legal epl 2 0
    fsfap               royalty        with or without modification are permitted in any medium without royalty
    gfdl                invariant      with no invariant sections no front cover texts
    gpl-2.0             general        gnu general public LICENSE as published by (?:[^ ]+ ){4,6}version 2
    gpl-3.0             general        gnu general public LICENSE as published by (?:[^ ]+ ){4,6}version 3
    isc                 fee            distribute this software for any purpose with or without fee is hereby granted
    json                evil           the software shall be used for good not evil
    lgpl-2.0            library        gnu library general public LICENSE as published by (?:[^ ]+ ){4,6}version 2
    lgpl-2.1            lesser         gnu lesser general public LICENSE as published by (?:[^ ]+ ){4,6}version 2 1
    lgpl-3.0            lesser         gnu lesser general public LICENSE as published by (?:[^ ]+ ){4,6}version 3
    mit                 obtaining      permission is hereby granted free of charge to any person obtaining a copy
    mit                 opensource     opensource org licenses? mit
    mpl-2.0             mpl            if a copy of the mpl was not distributed with this file
    mpl-2.0             mozilla        mozilla org mpl 2 0
    odbl-1.0            odbl           opendatacommons org licenses odbl
    openssl             openssl        includes software developed by the openssl project
    perl                perl           under the same terms as perl itself
    postgresql          written        for any purpose without fee and without a written agreement is hereby granted
    public-domain       disclaims      the author disclaims copyright to this source code
    unlicense           unencumbered   free and unencumbered software released into the public domain
    zlib                misrepresented the origin of this software must not be misrepresented
"""

# Negated license mentions, used to suppress false positives.
_NEGATIONS = """
    -  under   (?:not|never|no longer) (?:LICENSEd|released) under (?:[^ ]+ ){1,5}?LICENSE(?: V_[0-9]+){0,2}
    -  domain  (?:not|never) (?:been )?(?:placed|released|put) (?:in|into) the public domain
"""

RULES = (
    *_parse_rules(3, 0.0, _NEGATIONS),
    *_parse_rules(2, 0.98, _LICENSE_TEXTS),
    *_parse_rules(1, 0.9, _LICENSE_NAMES),
    *_parse_rules(1, 0.8, _RESTRICTIONS),
    *_parse_rules(0, 0.6, _LICENSE_FAMILIES),
)
