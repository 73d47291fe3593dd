"""Templates for the names and standard notices of common licenses.

Markup follows the SPDX matching guidelines. Words between `<<beginOptional>>` and `<<endOptional>>` are optional,
and these regions can be nested. `<<var;max=N>>` matches up to N arbitrary words, such as a copyright holder, and
`<<var;match=a b|c>>` matches one of the alternatives. All other words are required. Case and punctuation are ignored.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    markup: str


# Bare names of license families.
NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_LICENSED_UNDER = "<<var;match=licensed|released|distributed|available>> under <<beginOptional>>the terms of<<endOptional>> the"
_BY_FSF = "<<beginOptional>>as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>><<endOptional>>"
_ATTRIBUTION = "<<var;match=CC BY|Creative Commons Attribution>>"
_NON_COMMERCIAL = "<<var;match=NC|NonCommercial|Non Commercial>>"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: <<var;max=1>> Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. <<var;max=1>> Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

# Notices that grant a license or reserve all rights.
NOTICES = (
    Template(
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache License, <<beginOptional>>Version<<endOptional>> 2.0 <<beginOptional>>(the "License");
        you may not use this <<var;max=2>> except in compliance with the License.<<endOptional>>""",
    ),
    Template("mit", f"{_LICENSED_UNDER} MIT License"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;max=8>> to deal in
        the <<var;max=1>> without restriction""",
    ),
    Template(
        "gpl-2.0",
        f"the GNU General Public License {_BY_FSF} <<var;match=version 2|v2>>",
    ),
    Template(
        "gpl-3.0",
        f"the GNU General Public License {_BY_FSF} <<var;match=version 3|v3>>",
    ),
    Template("lgpl", "the GNU <<var;match=Lesser|Library>> General Public License"),
    Template("agpl", "the GNU Affero General Public License"),
    Template(
        "gfdl",
        "under <<beginOptional>>the terms of<<endOptional>> the GNU Free Documentation License",
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, <<var;match=v|version>> 2.0",
    ),
    Template("bsd", _BSD),
    Template(
        "bsd-3-clause",
        f"""{_BSD} <<var;max=1>> Neither the name of <<var;max=12>> nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and <<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0",
        "<<var;match=CC0|Creative Commons Zero>> 1.0 <<beginOptional>>Universal<<endOptional>>",
    ),
    Template(
        "cc-by-nc",
        f"<<beginOptional>>Licensed under<<endOptional>> {_ATTRIBUTION} {_NON_COMMERCIAL}",
    ),
    Template("cc-by-sa", f"{_ATTRIBUTION} <<var;match=SA|ShareAlike|Share Alike>>"),
    Template(
        "cc-by-nd",
        f"{_ATTRIBUTION} <<beginOptional>>{_NON_COMMERCIAL}<<endOptional>> <<var;match=ND|NoDerivatives|NoDerivs>>",
    ),
    Template(
        "all-rights-reserved",
        "<<beginOptional>>Copyright <<var;max=12>><<endOptional>> All rights reserved.",
    ),
)
