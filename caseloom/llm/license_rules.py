"""Licence detection rules.

A pattern is a regular expression over normalized text: lowercase words separated by single spaces, no punctuation, and
``_`` for each run of non-ASCII characters. For example, "GPL-3.0" becomes ``gpl 3 0``. One word that every match
contains is written in uppercase. It is the rule's keyword, and the rule runs only on texts that contain it.
"""

import re
from collections.abc import Mapping, Sequence
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """The strength of a match as evidence. When two matches overlap, the higher priority takes precedence."""

    HINT = 1
    NAME = 2
    WORDING = 3
    GRANT = 4
    DENIAL = 5


class Rule(NamedTuple):
    """A licence detection rule. A rule without a label only suppresses the matches that it covers."""

    label: str | None
    priority: Priority
    pattern: str

    @property
    def keyword(self) -> str:
        """The pattern's single uppercase word, converted to lowercase."""
        (keyword,) = re.findall(r"\b\d*[A-Z][A-Z\d_]*\b", self.pattern)
        return keyword.lower()


# Phrases that are always reported, even where another rule overrides them.
BASE_RULES = (
    Rule("mit", Priority.GRANT, "under the MIT license"),
    Rule("apache-2", Priority.GRANT, "APACHE license version 2"),
    Rule("cc-by-nc", Priority.NAME, "cc by NC"),
)

LICENSE = "licen[cs]e"
UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under(?: the terms of)?(?: the| an?)?"
VERSION = "(?:version |v ?)?"
PUBLIC = f"general PUBLIC {LICENSE}"
AS_PUBLISHED = "as published by the free software foundation(?: either)? version"
COMMONS = "creative COMMONS attribution"
NO_DERIVATIVES = "no ?deriv(?:s|atives?)(?: works)?"

NEGATION_PATTERNS = {
    None: [
        rf"NOT {UNDER} \w+(?: \w+){{0,3}}? {LICENSE}(?: version \d(?: \d)?)?",
        rf"no LONGER {UNDER} \w+(?: \w+){{0,3}}? {LICENSE}(?: version \d(?: \d)?)?",
        rf"INCOMPATIBLE with the \w+(?: \w+){{0,3}}? {LICENSE}(?: version \d(?: \d)?)?",
        "not in the public DOMAIN",
        "GPL (?:in)?compatible",
    ],
}

GRANT_PATTERNS = {
    "mit": [
        f"{UNDER} MIT(?: {LICENSE})?",
        f"{LICENSE} MIT",
        "MIT licen[cs]ed",
        "opensource org licenses MIT",
    ],
    "apache-2": [
        f"{UNDER} APACHE(?: {LICENSE})? {VERSION}2(?: 0)?",
        "APACHE org licenses license 2 0",
    ],
    "apache-1.1": [f"{UNDER} APACHE(?: software)?(?: {LICENSE})? {VERSION}1 1"],
    "gpl-2": [
        f"{UNDER}(?: gnu)? {PUBLIC} {VERSION}2(?: 0)?",
        f"gnu {PUBLIC} {AS_PUBLISHED} 2",
        "GNU org licenses(?: old licenses)? gpl 2 0",
    ],
    "gpl-3": [
        f"{UNDER}(?: gnu)? {PUBLIC} {VERSION}3(?: 0)?",
        f"gnu {PUBLIC} {AS_PUBLISHED} 3",
        "GNU org licenses gpl 3 0",
    ],
    "lgpl-2": [f"gnu library {PUBLIC} {AS_PUBLISHED} 2"],
    "lgpl-2.1": [
        f"gnu lesser {PUBLIC} {AS_PUBLISHED} 2 1",
        "GNU org licenses(?: old licenses)? lgpl 2 1",
    ],
    "lgpl-3": [f"gnu lesser {PUBLIC} {AS_PUBLISHED} 3", "GNU org licenses lgpl 3 0"],
    "agpl-3": [
        f"gnu affero {PUBLIC} {AS_PUBLISHED} 3",
        "GNU org licenses agpl(?: 3 0)?",
    ],
    "gfdl": [
        f"modify this document under the terms of the GNU free documentation {LICENSE}",
        "GNU org licenses fdl",
    ],
    "mpl-1.1": [f"subject to the MOZILLA public {LICENSE} version 1 1"],
    "mpl-2": [
        f"subject to the terms of the MOZILLA public {LICENSE} v 2 0",
        "MOZILLA org mpl 2 0",
    ],
    "epl-1": ["ECLIPSE org legal epl v10"],
    "epl-2": ["ECLIPSE org legal epl (?:2 0|v20)"],
    "bsd": [f"governed by a BSD style {LICENSE}"],
    "bsd-2-clause": ["opensource org licenses BSD 2 clause"],
    "bsd-3-clause": ["opensource org licenses BSD 3 clause"],
    "isc": [f"{UNDER} ISC(?: {LICENSE})?"],
    "bsl-1": ["BOOST org license 1 0"],
    "cc-by": [r"CREATIVECOMMONS org licenses by \d \d"],
    "cc-by-sa": ["CREATIVECOMMONS org licenses by sa"],
    "cc-by-nd": ["CREATIVECOMMONS org licenses by nd"],
    "cc-by-nc": ["CREATIVECOMMONS org licenses by nc", rf"{UNDER} cc by NC \d \d"],
    "cc-by-nc-sa": ["CREATIVECOMMONS org licenses by nc sa"],
    "cc-by-nc-nd": ["CREATIVECOMMONS org licenses by nc nd"],
    "cc0": ["CREATIVECOMMONS org publicdomain zero"],
    "odbl": ["OPENDATACOMMONS org licenses odbl"],
    "odc-by": ["OPENDATACOMMONS org licenses by"],
    "ofl": ["scripts sil org OFL"],
    "unlicense": [f"{UNDER} UNLICENSE", "UNLICENSE org"],
    "artistic": ["under the same terms as PERL itself"],
    "public-domain": [
        "CREATIVECOMMONS org publicdomain mark",
        "(?:released|placed|dedicated) (?:in|into|to) the public DOMAIN",
        "this (?:work|file|code|text|image) is in the public DOMAIN",
    ],
}

# Passages that are unique to the text of one licence.
LICENSE_TEXT_PATTERNS = {
    "mit": [
        "permission is HEREBY granted free of charge to any person obtaining a copy of this software",
        "shall be included in all copies or SUBSTANTIAL portions of the software",
    ],
    "apache-2": [
        "each contributor HEREBY grants to you a perpetual worldwide non exclusive no charge royalty free"
    ],
    "bsd": [
        "REDISTRIBUTION and use in source and binary forms with or without modification are permitted",
        "REDISTRIBUTIONS of source code must retain the above copyright notice",
    ],
    "bsd-3-clause": [
        "may be used to ENDORSE or promote products derived from this software"
    ],
    "bsd-4-clause": [
        "all ADVERTISING materials mentioning features or use of this software"
    ],
    "isc": [
        "distribute this software for any purpose with or without fee is HEREBY granted provided that"
    ],
    "0bsd": [
        "for any purpose with or without fee is HEREBY granted the software is provided"
    ],
    "zlib": [
        "the origin of this software must not be MISREPRESENTED",
        "altered source versions must be PLAINLY marked as such",
    ],
    "bsl-1": [
        "permission is HEREBY granted free of charge to any person or organization obtaining"
    ],
    "gpl": [f"you should have received a copy of the gnu {PUBLIC}"],
    "gpl-3": [f"the gnu general public {LICENSE} is a free COPYLEFT {LICENSE}"],
    "lgpl": [f"you should have received a copy of the gnu (?:lesser|library) {PUBLIC}"],
    "agpl-3": [f"you should have received a copy of the gnu affero {PUBLIC}"],
    "gfdl": ["with no INVARIANT sections no front cover texts"],
    "mpl-2": ["if a copy of the MPL was not distributed with this file"],
    "unlicense": [
        "this is free and UNENCUMBERED software released into the public domain"
    ],
    "cc0": ["has WAIVED all copyright and related or neighbou?ring rights"],
    "ofl": [f"this font software is licen[cs]ed under the SIL open font {LICENSE}"],
    "json": ["the software shall be used for good not EVIL"],
    "beerware": ["you can buy me a BEER in return"],
    "postgresql": [
        "for any purpose without fee and without a written agreement is HEREBY granted"
    ],
    "fsf-all-permissive": [
        "are permitted in any medium without ROYALTY provided the copyright notice"
    ],
    "proprietary": [
        "no part of this (?:publication|book|document|work) may be REPRODUCED",
        "UNAUTHORIZED (?:copying|reproduction|distribution|use)(?: \\w+){0,7}? is(?: strictly)? prohibited",
        "may not be (?:published )?broadcast rewritten or REDISTRIBUTED",
        "(?:confidential and )?PROPRIETARY (?:and confidential|information of)",
    ],
}

LICENSE_NAME_PATTERNS = {
    "mit": [f"MIT {LICENSE}", f"EXPAT {LICENSE}"],
    "mit-0": ["MIT no attribution"],
    "x11": [f"X11 {LICENSE}"],
    "apache": [f"APACHE(?: software)? {LICENSE}"],
    "apache-1.1": [f"APACHE(?: software)? {LICENSE} {VERSION}1 1"],
    "apache-2": [
        f"APACHE(?: software)? {LICENSE} {VERSION}2(?: 0)?",
        f"APACHE {VERSION}2(?: 0)? {LICENSE}",
    ],
    "bsd": [f"BSD(?: style)? {LICENSE}"],
    "0bsd": ["zero clause BSD", "BSD zero clause"],
    "bsd-2-clause": [
        "BSD (?:2|two) clause",
        f"(?:(?:2|two) clause|simplified) BSD(?: {LICENSE})?",
        f"FREEBSD {LICENSE}",
    ],
    "bsd-3-clause": [
        "BSD (?:3|three) clause",
        f"(?:(?:3|three) clause|new|modified|revised) BSD(?: {LICENSE})?",
    ],
    "bsd-4-clause": [
        "BSD (?:4|four) clause",
        f"(?:(?:4|four) clause|original) BSD(?: {LICENSE})?",
    ],
    "gpl": [f"(?:gnu )?{PUBLIC}", "GNU gpl"],
    "gpl-1": [f"(?:gnu )?{PUBLIC} {VERSION}1(?: 0)?"],
    "gpl-2": [
        f"(?:gnu )?{PUBLIC} {VERSION}2(?: 0)?",
        f"(?:gnu )?GPL {VERSION}2(?: 0)?",
        "GPLV2",
    ],
    "gpl-3": [
        f"(?:gnu )?{PUBLIC} {VERSION}3(?: 0)?",
        f"(?:gnu )?GPL {VERSION}3(?: 0)?",
        "GPLV3",
    ],
    "lgpl": [f"(?:gnu )?(?:lesser|library) {PUBLIC}", "(?:gnu )?LGPL"],
    "lgpl-2.1": [
        f"(?:gnu )?lesser {PUBLIC} {VERSION}2 1",
        f"(?:gnu )?LGPL {VERSION}2 1",
        "LGPLV2 1",
    ],
    "lgpl-3": [
        f"(?:gnu )?lesser {PUBLIC} {VERSION}3(?: 0)?",
        f"(?:gnu )?LGPL {VERSION}3(?: 0)?",
        "LGPLV3",
    ],
    "agpl-3": [
        f"(?:gnu )?affero {PUBLIC}(?: {VERSION}3(?: 0)?)?",
        f"(?:gnu )?AGPL(?: {VERSION}3(?: 0)?)?",
        "AGPLV3",
    ],
    "gfdl": [f"GNU free documentation {LICENSE}", "GFDL"],
    "mpl": [f"MOZILLA public {LICENSE}"],
    "mpl-1.1": [f"MOZILLA public {LICENSE} {VERSION}1 1", f"MPL {VERSION}1 1"],
    "mpl-2": [f"MOZILLA public {LICENSE} {VERSION}2(?: 0)?", f"MPL {VERSION}2(?: 0)?"],
    "epl": [f"ECLIPSE public {LICENSE}"],
    "epl-1": [f"ECLIPSE public {LICENSE} {VERSION}1 0", "EPL 1 0"],
    "epl-2": [f"ECLIPSE public {LICENSE} {VERSION}2 0", "EPL 2 0"],
    "cddl": [f"common development and DISTRIBUTION {LICENSE}", "CDDL 1 [01]"],
    "cpl": [f"common PUBLIC {LICENSE}"],
    "eupl": [f"european union PUBLIC {LICENSE}", f"EUPL {VERSION}1 [012]"],
    "cecill": ["CECILL(?: [bc])?"],
    "osl": [f"open SOFTWARE {LICENSE}", "OSL [123] [01]"],
    "afl": [f"ACADEMIC free {LICENSE}"],
    "ecl": [f"EDUCATIONAL community {LICENSE}"],
    "artistic": [
        f"ARTISTIC {LICENSE} {VERSION}[12](?: 0)?",
        f"perl ARTISTIC {LICENSE}",
    ],
    "isc": [f"ISC {LICENSE}"],
    "zlib": [f"ZLIB(?: libpng)? {LICENSE}"],
    "bsl-1": [f"BOOST software {LICENSE}"],
    "ncsa": [f"NCSA open source {LICENSE}"],
    "psf": [f"PYTHON software foundation {LICENSE}", f"PSF {LICENSE}"],
    "php": [f"PHP {LICENSE}"],
    "ruby": [f"RUBY(?: s)? {LICENSE}"],
    "postgresql": [f"POSTGRESQL {LICENSE}"],
    "openssl": [f"OPENSSL {LICENSE}"],
    "ms-pl": [f"MICROSOFT public {LICENSE}"],
    "ms-rl": [f"MICROSOFT reciprocal {LICENSE}"],
    "upl": [f"universal PERMISSIVE {LICENSE}"],
    "lppl": [f"LATEX project public {LICENSE}", "LPPL"],
    "ofl": [f"(?:sil )?open FONT {LICENSE}", "OFL 1 1"],
    "w3c": [f"W3C (?:software|document)(?: notice and| and document)? {LICENSE}"],
    "unicode": [f"UNICODE(?: inc)? {LICENSE}"],
    "blue-oak": [f"blue OAK model {LICENSE}"],
    "mulan": [f"MULAN (?:psl|permissive software {LICENSE})"],
    "wtfpl": ["WTFPL"],
    "beerware": [f"BEER ware {LICENSE}", "BEERWARE"],
    "unlicense": ["the UNLICENSE"],
    "sspl": [f"server side PUBLIC {LICENSE}", "SSPL"],
    "busl": [f"BUSINESS source {LICENSE}", "BUSL 1 1"],
    "elastic": [f"ELASTIC {LICENSE}"],
    "commons-clause": ["COMMONS clause"],
    "polyform": ["POLYFORM (?:noncommercial|shield|strict|perimeter|small business)"],
    "openrail": ["OPENRAIL", "CREATIVEML open rail", f"RESPONSIBLE ai {LICENSE}"],
    "cc0": ["CC0", "creative COMMONS zero"],
    "cc-by": [r"CC by \d \d", f"CC by {LICENSE}", COMMONS],
    "cc-by-sa": [
        "CC by sa",
        f"{COMMONS} share ?alike",
        "NAMENSNENNUNG weitergabe unter gleichen bedingungen",
    ],
    "cc-by-nd": [
        "CC by nd",
        f"{COMMONS} {NO_DERIVATIVES}",
        "NAMENSNENNUNG keine bearbeitung(?:en)?",
    ],
    "cc-by-nc": [
        f"{COMMONS} non ?commercial",
        "NAMENSNENNUNG nicht ?kommerziell",
        "ATTRIBUTION pas d[ _]utilisation commerciale",
        "ATRIBUCI_N no ?comercial",
    ],
    "cc-by-nc-sa": ["cc by NC sa", f"{COMMONS} non ?commercial share ?alike"],
    "cc-by-nc-nd": ["cc by NC nd", f"{COMMONS} non ?commercial {NO_DERIVATIVES}"],
    "odbl": [f"open DATABASE {LICENSE}", "ODBL"],
    "odc-by": [f"open data COMMONS attribution {LICENSE}", "ODC by"],
    "pddl": [f"public domain DEDICATION and {LICENSE}"],
    "cdla": [f"COMMUNITY data {LICENSE} agreement", "CDLA (?:permissive|sharing)"],
    "ogl": [f"open GOVERNMENT {LICENSE}"],
    "etalab": ["licence OUVERTE"],
    "dl-de": ["DATENLIZENZ deutschland"],
    "free-art": [f"free ART {LICENSE}", "licence art LIBRE"],
    "proprietary": [f"end USER {LICENSE} agreement"],
}

HINT_PATTERNS = {
    "all-rights-reserved": [
        "all rights RESERVED",
        "alle rechte VORBEHALTEN",
        "tous DROITS r[e_]serv[e_]s",
        "todos los derechos RESERVADOS",
        "todos os direitos RESERVADOS",
        "tutti i diritti RISERVATI",
        "alle rechten VOORBEHOUDEN",
    ],
    "copyright": [r"COPYRIGHT(?: c| _)? (?:19|20)\d\d", "URHEBERRECHTLICH gesch_tzt"],
    "creative-commons": ["creative COMMONS", "some rights RESERVED"],
    "public-domain": [
        "in the public DOMAIN",
        "GEMEINFREI",
        "dans le DOMAINE public",
        "de DOMINIO p_blico",
    ],
    "non-commercial": [
        "for non COMMERCIAL (?:use|purposes) only",
        "not for COMMERCIAL use",
        "for (?:personal|research|educational) (?:use|purposes) ONLY",
    ],
    "no-training": [
        "(?:may|must) not be used (?:to train|for training) (?:any )?(?:ai|machine learning|language) MODELS",
        "text and data MINING (?:is prohibited|rights(?: are)? reserved)",
    ],
}

# Normalized SPDX identifiers, keyed by label.
SPDX_IDENTIFIERS = {
    "mit": "mit",
    "mit-0": "mit 0",
    "apache-2": "apache 2 0",
    "0bsd": "0bsd",
    "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause",
    "gpl-2": "gpl 2 0",
    "gpl-3": "gpl 3 0",
    "lgpl-2.1": "lgpl 2 1",
    "lgpl-3": "lgpl 3 0",
    "agpl-3": "agpl 3 0",
    "mpl-2": "mpl 2 0",
    "epl-2": "epl 2 0",
    "isc": "isc",
    "zlib": "zlib",
    "bsl-1": "bsl 1 0",
    "unlicense": "unlicense",
    "cc0": "cc0 1 0",
}


def _build_rules(
    priority: Priority, patterns_by_label: Mapping[str | None, Sequence[str]]
) -> list[Rule]:
    return [
        Rule(label, priority, pattern)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    ]


# Order matters: ties between otherwise equal matches go to the earlier rule.
RULES = (
    *BASE_RULES,
    *_build_rules(Priority.DENIAL, NEGATION_PATTERNS),
    *(
        Rule(label, Priority.GRANT, f"SPDX license identifier {words}")
        for label, words in SPDX_IDENTIFIERS.items()
    ),
    *_build_rules(Priority.GRANT, GRANT_PATTERNS),
    *_build_rules(Priority.WORDING, LICENSE_TEXT_PATTERNS),
    *_build_rules(Priority.NAME, LICENSE_NAME_PATTERNS),
    *_build_rules(Priority.HINT, HINT_PATTERNS),
)
