"""Regex signatures for detecting public licences.

Patterns match normalised text: lower-case words joined by single spaces, with punctuation removed,
so ``Apache-2.0`` becomes ``apache 2 0``. Each rule is a ``(label, keywords, pattern)`` tuple, and
every match must contain at least one of the keywords. Rules are grouped by match confidence.
"""

from typing import NamedTuple


class LicenseSignature(NamedTuple):
    """A detection rule. Rules with no label are not reported but suppress overlapping matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int


_LICENSE = "licen[sc]e"
_GPL = f"(?:gnu )?general public {_LICENSE}(?: gpl)?"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}(?: lgpl)?"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}(?: agpl)?"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_BY_FSF = "as published by the free software foundation"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_URL = "creativecommons org licenses"
_OSI_URL = "opensource org licenses?"
_SPDX = "spdx license identifier"


def _version_pattern(version: str) -> str:
    """Build a regex for common version formats: ``2 0`` also matches ``v2`` and ``version 2``."""
    digits = (
        version.removesuffix(" 0") + "(?: 0|(?! [1-9] ))"
        if version.endswith(" 0")
        else version
    )
    return f"(?:version |ver |v ?)?{digits}"


def _or_later_notice(name: str, version: str) -> str:
    return f"{name} {_BY_FSF} either version {version} (?:of the license )?{_OR_LATER}"


# Phrases that mention a licence without applying it.
_DISCLAIMER_RULES = (
    (
        None,
        "not",
        f"not (?:licensed|released|distributed) under (?:the )?(?:{_GPL}|(?:gnu )?gpl)",
    ),
    (
        None,
        "not",
        f"not (?:licensed|released) under (?:the )?(?:mit|apache|bsd) {_LICENSE}",
    ),
    (None, "compatible", f"compatible with (?:the )?(?:{_GPL}|(?:gnu )?gpl)"),
    (None, "incompatible", f"incompatible with (?:the )?(?:{_GPL}|(?:gnu )?gpl)"),
    (None, "compatible incompatible", "(?:gnu )?l?gpl (?:in)?compatible"),
    (None, "not", "not (?:yet )?in the public domain"),
    (None, "unlike", f"unlike the (?:{_GPL}|(?:mit|apache|bsd) {_LICENSE})"),
)

# Excerpts from licence texts and standard notices.
_LICENSE_TEXT_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of (?:[^ ]+ ){1,16}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "apache-2.0",
        "apache",
        f"licensed under the apache {_LICENSE} {_version_pattern('2 0')}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("apache-1.1", "apache", "apache software foundation must not be used to endorse"),
    ("gpl-2.0-or-later", "general", _or_later_notice(_GPL, "2")),
    ("gpl-3.0-or-later", "general", _or_later_notice(_GPL, "3")),
    ("gpl-2.0", "general", f"{_GPL} (?:version 2 {_BY_FSF}|{_BY_FSF} version 2)"),
    ("gpl-3.0", "general", f"{_GPL} (?:version 3 {_BY_FSF}|{_BY_FSF} version 3)"),
    ("lgpl-2.0-or-later", "general", _or_later_notice(_LGPL, "2")),
    ("lgpl-2.1-or-later", "general", _or_later_notice(_LGPL, "2 1")),
    ("lgpl-3.0-or-later", "general", _or_later_notice(_LGPL, "3")),
    ("agpl-3.0-or-later", "affero", _or_later_notice(_AGPL, "3")),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        "this file are subject to the mozilla public license version 1 1",
    ),
    (
        "epl",
        "eclipse",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("python-2.0", "psf", "agreement is between the python software foundation psf"),
    ("artistic", "perl", "under the same terms as perl itself"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "fsfap",
        "royalty",
        "permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
    (
        "classpath-exception",
        "linking",
        "linking this library statically or dynamically with other",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly",
    ),
    ("proprietary", "publication", "no part of this publication may be reproduced"),
)

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = (
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{_SPDX} busl 1 1"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
)

# Licence URLs.
_URL_RULES = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", f"{_OSI_URL} mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("bsd-2-clause", "opensource", f"{_OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_URL} bsd 3 clause"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-4.0", "creativecommons", f"{_CC_URL} by 4 0"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-sa-4.0", "creativecommons", f"{_CC_URL} by sa 4 0"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-4.0", "creativecommons", f"{_CC_URL} by nc 4 0"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# Names that identify a specific licence.
_NAME_RULES = (
    ("mit", "mit", f"mit (?:x11 |expat )?{_LICENSE}d?"),
    ("mit", "mit", f"(?:{_LICENSE}|licensed under(?: the)?) mit(?! {_LICENSE})"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "lizenz licencia", "mit lizenz|licencia mit"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {_LICENSE})"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("0bsd", "bsd 0bsd", f"(?:0bsd|zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd", f"(?:bsd 2 clause|(?:2|two) clause bsd)(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:bsd 3 clause|(?:3|three) clause bsd)(?: {_LICENSE})?"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    ("bsd-4-clause", "bsd", f"(?:bsd 4 clause|(?:4|four) clause bsd)(?: {_LICENSE})?"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_version_pattern('1 0')}",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{_LICENSE} {_version_pattern('1 1')}",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_version_pattern('2 0')}",
    ),
    ("apache-2.0", "apache", f"apache {_version_pattern('2 0')} {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}|licencia) apache {_version_pattern('2 0')}",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_version_pattern('1 0')}"),
    ("gpl-2.0", "general", f"{_GPL} {_version_pattern('2 0')}|version 2 of the {_GPL}"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?(?:gpl {_version_pattern('2 0')}|gplv?2)"),
    ("gpl-2.0-or-later", "general", f"{_GPL} {_version_pattern('2 0')} {_OR_LATER}"),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gnu )?(?:gpl {_version_pattern('2 0')}|gplv2) {_OR_LATER}",
    ),
    ("gpl-3.0", "general", f"{_GPL} {_version_pattern('3 0')}|version 3 of the {_GPL}"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?(?:gpl {_version_pattern('3 0')}|gplv?3)"),
    ("gpl-3.0-or-later", "general", f"{_GPL} {_version_pattern('3 0')} {_OR_LATER}"),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gnu )?(?:gpl {_version_pattern('3 0')}|gplv3) {_OR_LATER}",
    ),
    ("lgpl-2.0", "lesser library", f"{_LGPL} {_version_pattern('2 0')}"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_version_pattern('2 1')}"),
    (
        "lgpl-2.1",
        "lgpl lgplv2",
        f"(?:gnu )?(?:lgpl {_version_pattern('2 1')}|lgplv2 1)",
    ),
    (
        "lgpl-2.1-or-later",
        "general lgpl",
        f"(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern('2 1')} {_OR_LATER}",
    ),
    ("lgpl-3.0", "lesser library", f"{_LGPL} {_version_pattern('3 0')}"),
    ("lgpl-3.0", "lgpl lgplv3", f"(?:gnu )?(?:lgpl {_version_pattern('3 0')}|lgplv3)"),
    (
        "lgpl-3.0-or-later",
        "general lgpl",
        f"(?:{_LGPL}|(?:gnu )?lgpl) {_version_pattern('3 0')} {_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"{_AGPL} {_version_pattern('3 0')}"),
    ("agpl-3.0", "agpl agplv3", f"(?:gnu )?(?:agpl {_version_pattern('3 0')}|agplv3)"),
    (
        "agpl-3.0-or-later",
        "affero agpl",
        f"(?:{_AGPL}|(?:gnu )?agpl) {_version_pattern('3 0')} {_OR_LATER}",
    ),
    ("gfdl-1.2", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_version_pattern('1 2')}"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{_GFDL}|gfdl) {_version_pattern('1 3')}"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_version_pattern('1 1')}",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_version_pattern('2 0')}",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"eclipse public {_LICENSE} {_version_pattern('1 0')}|epl 1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"eclipse public {_LICENSE} {_version_pattern('2 0')}|epl 2 0",
    ),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cddl-1.0", "cddl", f"cddl {_version_pattern('1 0')}"),
    ("cddl-1.1", "cddl", f"cddl {_version_pattern('1 1')}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_version_pattern('1 1')}",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_version_pattern('1 2')}",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_version_pattern('2 1')}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_version_pattern('1 0')}"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_version_pattern('2 0')}"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_version_pattern('3 0')}"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_version_pattern('3 0')}"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng png", f"(?:libpng|png reference library) {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("python-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("qpl-1.0", "q", f"q public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {_LICENSE}|sspl {_version_pattern('1 0')}",
    ),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_version_pattern('2 0')}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause (?:{_LICENSE} )?condition"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        f"(?:creativeml |bigscience )?open ?rail (?:m )?{_LICENSE}",
    ),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "commons", "creative commons (?:zero|public domain dedication)"),
    ("cc-by-2.0", "commons cc", f"(?:{_CC}|cc by) 2 0"),
    ("cc-by-2.5", "commons cc", f"(?:{_CC}|cc by) 2 5"),
    ("cc-by-3.0", "commons cc", f"(?:{_CC}|cc by) 3 0"),
    ("cc-by-4.0", "commons cc", f"(?:{_CC}|cc by) 4 0"),
    ("cc-by-sa-2.0", "commons cc", f"(?:{_CC} {_SA}|cc by sa) 2 0"),
    ("cc-by-sa-3.0", "commons cc", f"(?:{_CC} {_SA}|cc by sa) 3 0"),
    ("cc-by-sa-4.0", "commons cc", f"(?:{_CC} {_SA}|cc by sa) 4 0"),
    ("cc-by-nc-3.0", "commons cc", f"(?:{_CC} {_NC}|cc by nc) 3 0"),
    ("cc-by-nc-4.0", "commons cc", f"(?:{_CC} {_NC}|cc by nc) 4 0"),
    ("cc-by-nd-3.0", "commons cc", f"(?:{_CC} {_ND}|cc by nd) 3 0"),
    ("cc-by-nd-4.0", "commons cc", f"(?:{_CC} {_ND}|cc by nd) 4 0"),
    ("cc-by-nc-sa-3.0", "commons cc", f"(?:{_CC} {_NC} {_SA}|cc by nc sa) 3 0"),
    ("cc-by-nc-sa-4.0", "commons cc", f"(?:{_CC} {_NC} {_SA}|cc by nc sa) 4 0"),
    ("cc-by-nc-nd-3.0", "commons cc", f"(?:{_CC} {_NC} {_ND}|cc by nc nd) 3 0"),
    ("cc-by-nc-nd-4.0", "commons cc", f"(?:{_CC} {_NC} {_ND}|cc by nc nd) 4 0"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl-uk", "government", f"open government licence {_version_pattern('[123] 0')}"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
)

# Licence families and generic rights statements.
_MENTION_RULES = (
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("gpl", "general", _GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|(?<=under the )gpl"),
    ("gpl", "publique pública", "licence publique générale|licencia pública general"),
    ("lgpl", "general lgpl", f"{_LGPL}|(?:gnu )?lgpl"),
    ("agpl", "affero agpl", f"{_AGPL}|(?:gnu )?(?:agpl|affero gpl)"),
    ("gfdl", "documentation gfdl", f"{_GFDL}|gfdl"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("artistic", "perl", f"perl artistic {_LICENSE}"),
    ("cc", "commons", f"creative commons (?:{_LICENSE}|lizenz)"),
    ("cc-by", "commons cc", f"{_CC}|cc by"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|atribución|reconocimiento|paternité)",
    ),
    ("cc-by-sa", "commons cc", f"{_CC} {_SA}|cc by sa"),
    ("cc-by-nc", "commons cc", f"{_CC} {_NC}|cc by nc"),
    ("cc-by-nd", "commons cc", f"{_CC} {_ND}|cc by nd"),
    ("cc-by-nc-sa", "commons cc", f"{_CC} {_NC} {_SA}|cc by nc sa"),
    ("cc-by-nc-nd", "commons cc", f"{_CC} {_NC} {_ND}|cc by nc nd"),
    ("public-domain", "domain", "(?:in|into|dedicated to) the public domain"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
)

SIGNATURES = tuple(
    LicenseSignature(label, tuple(keywords.split()), pattern, priority)
    for priority, rules in {
        100: _DISCLAIMER_RULES,
        99: _SPDX_TAG_RULES,
        95: _LICENSE_TEXT_RULES,
        85: _URL_RULES,
        75: _NAME_RULES,
        50: _MENTION_RULES,
    }.items()
    for label, keywords, pattern in rules
)
