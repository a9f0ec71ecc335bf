"""Licence detection rules, in descending order of priority.

Patterns match whole words in text tokenised by `split_words` and joined by single spaces: "CC BY-SA 4.0" becomes
"cc by sa 4 0". Texts are prefiltered on a rule's keywords, so every match of its pattern must contain one of them.
Labels are lowercase SPDX identifiers where available, otherwise the name of a licence family or restriction.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule. `keywords` is space-separated; `confidence` is how reliably a match identifies the text's terms."""

    label: str
    keywords: str
    pattern: str
    confidence: float


LICENSE = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
OR_LATER = "(?: of the licen[cs]e)? or(?: at your option)?(?: any)? later(?: version)?"
LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under(?: the terms of)?(?: the| an?)?"
CC = "creative commons(?: licen[cs]e)?"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
YEAR = "(?:19|20)[0-9]{2}"

# Excerpts from licence texts and their standard notices.
_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license",
    ),
    (
        "agpl-3.0",
        "affero",
        "the gnu affero general public license is a free copyleft license",
    ),
    (
        "lgpl-3.0",
        "lesser",
        "this version of the gnu lesser general public license incorporates the terms",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented you must not claim",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "ofl-1.1",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
)

# URLs where licences are published.
_LICENSE_URLS = (
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("lgpl", "gnu", "gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("gpl", "gnu", "gnu org (?:licenses (?:old licenses )?|copyleft )gpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("lppl", "latex", "latex project org lppl"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Licence names and identifiers with a version or variant.
_EXACT_NAMES = (
    ("cc-by-nc-nd-4.0", "cc", f"cc by nc nd {VERSION_PREFIX}4 0"),
    ("cc-by-nc-nd-3.0", "cc", f"cc by nc nd {VERSION_PREFIX}3 0"),
    ("cc-by-nc-nd-2.0", "cc", f"cc by nc nd {VERSION_PREFIX}2 0"),
    ("cc-by-nc-sa-4.0", "cc", f"cc by nc sa {VERSION_PREFIX}4 0"),
    ("cc-by-nc-sa-3.0", "cc", f"cc by nc sa {VERSION_PREFIX}3 0"),
    ("cc-by-nc-sa-2.0", "cc", f"cc by nc sa {VERSION_PREFIX}2 0"),
    ("cc-by-nc-4.0", "cc", f"cc by nc {VERSION_PREFIX}4 0"),
    ("cc-by-nc-3.0", "cc", f"cc by nc {VERSION_PREFIX}3 0"),
    ("cc-by-nc-2.0", "cc", f"cc by nc {VERSION_PREFIX}2 0"),
    ("cc-by-nd-4.0", "cc", f"cc by nd {VERSION_PREFIX}4 0"),
    ("cc-by-nd-3.0", "cc", f"cc by nd {VERSION_PREFIX}3 0"),
    ("cc-by-sa-4.0", "cc", f"cc by sa {VERSION_PREFIX}4 0"),
    ("cc-by-sa-3.0", "cc", f"cc by sa {VERSION_PREFIX}3 0"),
    ("cc-by-sa-2.5", "cc", f"cc by sa {VERSION_PREFIX}2 5"),
    ("cc-by-sa-2.0", "cc", f"cc by sa {VERSION_PREFIX}2 0"),
    ("cc-by-4.0", "cc", f"cc by {VERSION_PREFIX}4 0"),
    ("cc-by-3.0", "cc", f"cc by {VERSION_PREFIX}3 0"),
    ("cc-by-2.5", "cc", f"cc by {VERSION_PREFIX}2 5"),
    ("cc-by-2.0", "cc", f"cc by {VERSION_PREFIX}2 0"),
    ("cc-by-nc-nd-4.0", "attribution", f"(?:{CC} )?attribution {NC} {ND} 4 0"),
    ("cc-by-nc-nd-3.0", "attribution", f"(?:{CC} )?attribution {NC} {ND} 3 0"),
    ("cc-by-nc-sa-4.0", "attribution", f"(?:{CC} )?attribution {NC} {SA} 4 0"),
    ("cc-by-nc-sa-3.0", "attribution", f"(?:{CC} )?attribution {NC} {SA} 3 0"),
    ("cc-by-nc-4.0", "attribution", f"(?:{CC} )?attribution {NC} 4 0"),
    ("cc-by-nc-3.0", "attribution", f"(?:{CC} )?attribution {NC} 3 0"),
    ("cc-by-nd-4.0", "attribution", f"(?:{CC} )?attribution {ND} 4 0"),
    ("cc-by-sa-4.0", "attribution", f"(?:{CC} )?attribution {SA} (?:{LICENSE} )?4 0"),
    ("cc-by-sa-3.0", "attribution", f"(?:{CC} )?attribution {SA} (?:{LICENSE} )?3 0"),
    (
        "cc-by-4.0",
        "attribution",
        f"{CC} attribution (?:{LICENSE} )?4 0|attribution 4 0 international",
    ),
    (
        "cc-by-3.0",
        "attribution",
        f"{CC} attribution (?:{LICENSE} )?3 0|attribution 3 0 unported",
    ),
    (
        "cc0-1.0",
        "cc0",
        f"cc0 (?:1 0(?: universal)?(?: public domain dedication)?|{LICENSE}|public domain)",
    ),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    ("cc-pdm-1.0", "domain", "public domain mark(?: 1 0)?"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero general public {LICENSE} (?:[^ ]+ ){{0,9}}?{VERSION_PREFIX}3(?: 0)?{OR_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "agpl agplv3",
        f"(?:agpl {VERSION_PREFIX}3(?: 0)?|agplv3){OR_LATER}",
    ),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero general public {LICENSE} {VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agplv3", f"agpl {VERSION_PREFIX}3(?: 0)?|agplv3"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(?:gnu )?lesser general public {LICENSE} (?:[^ ]+ ){{0,9}}?{VERSION_PREFIX}3(?: 0)?{OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(?:gnu )?lesser general public {LICENSE} (?:[^ ]+ ){{0,9}}?{VERSION_PREFIX}2 1{OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl lgplv3",
        f"(?:lgpl {VERSION_PREFIX}3(?: 0)?|lgplv3){OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(?:lgpl {VERSION_PREFIX}2|lgplv2) 1{OR_LATER}",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser general public {LICENSE} {VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser general public {LICENSE} {VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl lgplv3", f"lgpl {VERSION_PREFIX}3(?: 0)?|lgplv3"),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:lgpl {VERSION_PREFIX}2|lgplv2) 1"),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"gnu general public {LICENSE} (?:[^ ]+ ){{0,9}}?{VERSION_PREFIX}3(?: 0)?{OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"gnu general public {LICENSE} (?:[^ ]+ ){{0,9}}?{VERSION_PREFIX}2(?: 0)?{OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gpl {VERSION_PREFIX}3(?: 0)?|gplv3){OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gpl {VERSION_PREFIX}2(?: 0)?|gplv2){OR_LATER}",
    ),
    (
        "gpl-3.0",
        "license licence",
        f"(?:gnu )?general public {LICENSE} (?:gpl )?{VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "gpl-2.0",
        "license licence",
        f"(?:gnu )?general public {LICENSE} (?:gpl )?{VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-1.0", "gnu", f"gnu general public {LICENSE} version 1(?: 0)?"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {LICENSE}"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {LICENSE}"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gpl {VERSION_PREFIX}3(?: 0)?|gplv?3"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gpl {VERSION_PREFIX}2(?: 0)?|gplv?2"),
    (
        "gfdl-1.3",
        "gnu gfdl",
        f"(?:gnu free documentation {LICENSE}|gfdl) {VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "gnu gfdl",
        f"(?:gnu free documentation {LICENSE}|gfdl) {VERSION_PREFIX}1 2",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}|(?:identifier|{LICENSE}|{LICENSED_UNDER}) apache 2 0",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd {LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd {LICENSE}",
    ),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd {LICENSE}",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("0bsd", "bsd 0bsd", f"0bsd|bsd zero clause|zero clause bsd(?: {LICENSE})?"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {LICENSE}|identifier mit 0"),
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat) {LICENSE}d?|{LICENSE} (?:identifier )?mit",
    ),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}1 0"),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION_PREFIX}1 0",
    ),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}1 0"),
    ("afl-3.0", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION_PREFIX}3 0"),
    (
        "osl-3.0",
        "license licence osl",
        f"(?:open software {LICENSE}|osl) {VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {LICENSE}|ecl) {VERSION_PREFIX}2 0",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {LICENSE}|ofl) {VERSION_PREFIX}1 1",
    ),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project public {LICENSE}|lppl) {VERSION_PREFIX}1 3c",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION_PREFIX}3 01|version 3 01 of the php {LICENSE}",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE}|zpl) {VERSION_PREFIX}2 1"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {LICENSE}|apsl) {VERSION_PREFIX}2 0",
    ),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(?:mulan ?psl|mulan permissive software {LICENSE}) {VERSION_PREFIX}2(?: 0)?",
    ),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {LICENSE}|ogl uk) {VERSION_PREFIX}3(?: 0)?",
    ),
    ("etalab-2.0", "ouverte etalab", f"(?:licence ouverte|etalab) {VERSION_PREFIX}2 0"),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland namensnennung|dl de by) {VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz dl",
        f"(?:datenlizenz deutschland zero|dl de zero) {VERSION_PREFIX}2 0",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        f"(?:community data {LICENSE} agreement|cdla) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
)

# Unversioned licence names.
_NAMES = (
    ("cc-by-nc-nd", "cc attribution", f"cc by nc nd|(?:{CC} )?attribution {NC} {ND}"),
    ("cc-by-nc-sa", "cc attribution", f"cc by nc sa|(?:{CC} )?attribution {NC} {SA}"),
    ("cc-by-nc", "cc attribution", f"cc by nc|(?:{CC} )?attribution {NC}"),
    ("cc-by-nd", "cc attribution", f"cc by nd|(?:{CC} )?attribution {ND}"),
    ("cc-by-sa", "cc attribution", f"cc by sa|(?:{CC} )?attribution {SA}"),
    (
        "cc-by-nc",
        "namensnennung",
        f"(?:{CC} )?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{CC} )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{CC} )?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-sa", "partage", f"(?:{CC} )?attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        f"(?:{CC} )?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        f"(?:{CC} )?(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by",
        "commons",
        f"{CC} (?:attribution|namensnennung|atribución|reconocimiento)",
    ),
    ("agpl", "affero agpl", f"(?:gnu )?affero (?:general public {LICENSE}|gpl)|agpl"),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:gnu )?(?:lesser|library) (?:general public {LICENSE}|gpl)|lgpl",
    ),
    ("gfdl", "gnu gfdl", f"gnu (?:free documentation {LICENSE}|fdl)|gfdl"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?|{LICENSED_UNDER} gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("apache", "apache", f"apache (?:software )?{LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE}d?"),
    ("mit", "mit", f"{LICENSED_UNDER} mit"),
    ("isc", "isc", f"isc {LICENSE}|{LICENSE} (?:identifier )?isc"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|identifier zlib"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {LICENSE}|cddl {LICENSE}",
    ),
    ("cpl-1.0", "license licence", f"common public {LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    (
        "artistic",
        "artistic perl",
        f"{LICENSED_UNDER} artistic {LICENSE}|under the same terms as perl itself",
    ),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("busl-1.1", "license licence busl", f"business source {LICENSE}|busl 1 1"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {LICENSE}|sspl {VERSION_PREFIX}1(?: 0)?",
    ),
    ("commons-clause", "commons", f"commons clause {LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("cern-ohl", "cern", f"cern (?:open hardware {LICENSE}|ohl)"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail rail", "openrail|open rail m"),
    ("odbl-1.0", "database odbl", f"open database {LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("ogl-canada", "canada", f"open government {LICENSE} (?:– )?canada"),
    ("ogl-uk", "government", f"open government {LICENSE}"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("opl-1.0", "publication", f"open publication {LICENSE}"),
)

# Statements that grant or withhold rights without naming a licence.
_STATEMENTS = (
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:any )?(?:ai|artificial intelligence)",
    ),
    (
        "no-ai-training",
        "mining",
        "(?:including those|reserved) for text and data mining",
    ),
    (
        "confidential",
        "confidential",
        "(?:proprietary|private|privileged) and confidential|confidential and proprietary",
    ),
    ("confidential", "internal", "for internal use only"),
    (
        "no-redistribution",
        "reproduced",
        "no part of this (?:[^ ]+ ){1,3}may be reproduced",
    ),
    ("no-redistribution", "redistributed", "may not be (?:[^ ]+ ){0,5}redistributed"),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,9}prohibited",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:not permitted|prohibited)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    ("eula", "agreement", f"end user {LICENSE} agreement"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "prawa", "wszelkie prawa zastrzeżone"),
    ("reserved", "защищены", "[Вв]се права защищены"),
    (
        "public-domain",
        "domain",
        "(?:released into|dedicated to|placed in(?:to)?|work is in) the public domain",
    ),
    (
        "public-domain",
        "government",
        "work of the (?:united states|u s|us) (?:federal )?government",
    ),
    ("public-domain", "copyright", "no known copyright restrictions"),
)

# Generic phrases that appear in most notices of their licence family.
CORE_PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "license", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Weak signals that licence terms apply, without identifying which.
_HINTS = (
    ("creative-commons", "commons reserved", "creative commons|some rights reserved"),
    ("spdx", "spdx", "spdx license identifier"),
    ("copyright", "copyright ©", f"(?:copyright(?: c| ©)?|©) {YEAR}"),
    (
        "permission",
        "permission",
        "(?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission",
    ),
)

_CONFIDENCE_TIERS = (
    (_LICENSE_TEXTS, 0.99),
    (_LICENSE_URLS, 0.95),
    (_EXACT_NAMES, 0.9),
    (_NAMES, 0.8),
    (_STATEMENTS, 0.7),
    (CORE_PHRASES, 0.7),
    (_HINTS, 0.4),
)

SIGNATURES = tuple(
    Signature(*rule, confidence)
    for rules, confidence in _CONFIDENCE_TIERS
    for rule in rules
)
