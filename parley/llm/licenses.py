"""Licenses that texts name or quote, found by ordered signature rules.

A text is read as its words in lower case with single spaces between, so that line ends,
comment signs and punctuation don't matter.  Each rule is a regular expression over such text,
with a word that every match holds: only rules whose word occurs in a text are tried on it.

Rules are ordered by what they prove: an identifier tag, then a license's own wording, its title
with a version, its title, a mere mention.  A find that lies within one of an earlier
kind, or within a longer one of the same kind, is suppressed: the title inside a notice is no second license.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import words as W
from parley.llm.tables import documents, id_and_text

#: What a find proves, the strongest first, and how sure it makes a license.
KINDS = {"tag": 1.0, "wording": 0.95, "version": 0.9, "title": 0.8, "mention": 0.5}

#: Phrases whose every place is reported, whatever else is found there.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# kind, label, a word of every match, expression
_RULES = r"""
wording mit obtaining permission is hereby granted free of charge to any person obtaining a copy of this software
wording mit-0 furnished to deal in the software without restriction (?:[^ ]+ ){0,33}to whom the software is furnished to do so the software is provided as is
wording x11 consortium except as contained in this notice the name of the x consortium shall not be used in advertising
wording isc hereby permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
wording 0bsd hereby permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software
wording hpnd permission permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose
wording bsd redistribution redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
wording bsd-3-clause endorse neither the names? of (?:[^ ]+ ){1,33}may be used to endorse or promote products derived from this software
wording bsd-3-clause endorse the name of the (?:author|company|copyright holder) may not be used to endorse or promote products derived from this software
wording bsd-4-clause advertising all advertising materials mentioning features or use of this software must display the following acknowledge?ment
wording bsd-3-clause-clear patent no express or implied licenses to any party s patent rights are granted by this license
wording apache-1.1 acknowledgment the end user documentation included with the redistribution if any must include the following acknowledgment this product includes software developed by the apache software foundation
wording apache-2.0 apache licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
wording apache-2.0 perpetual each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce
wording gpl-2.0-or-later gnu you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
wording gpl-3.0-or-later gnu you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
wording gpl-2.0-only gnu you can redistribute it and or modify it under the terms of the gnu general public license (?:version 2 )?as published by the free software foundation(?: version 2)?(?! either)
wording gpl-2.0 gnu the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license
wording gpl-3.0 gnu the gnu general public license is a free copyleft license for software and other kinds of works
wording lgpl-2.1-or-later gnu you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
wording lgpl-3.0-or-later gnu you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
wording lgpl-2.0-or-later gnu under the terms of the gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
wording lgpl-3.0 supplemented this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license supplemented by
wording agpl-3.0-or-later affero under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
wording agpl-3.0 affero the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community
wording gfdl-1.3 invariant permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3 (?:[^ ]+ ){0,33}with no invariant sections
wording gfdl-1.2 invariant permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2 (?:[^ ]+ ){0,33}with no invariant sections
wording mpl-2.0 mozilla this source code form is subject to the terms of the mozilla public license v 2 0
wording mpl-1.1 mozilla the contents of this file are subject to the mozilla public license version 1 1 the license you may not use this file except in compliance with the license
wording mpl-1.0 mozilla the contents of this file are subject to the mozilla public license version 1 0 the license you may not use this file except in compliance with the license
wording npl-1.1 netscape the contents of this file are subject to the netscape public license version 1 1
wording epl-1.0 eclipse this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
wording epl-2.0 eclipse this program and the accompanying materials are made available under the terms of the eclipse public license (?:v 2 0|2 0|v2 0)
wording cddl-1.0 cddl the contents of this file are subject to the terms of (?:either )?(?:[^ ]+ ){0,20}common development and distribution license (?:[^ ]+ ){0,3}cddl
wording cpl-1.0 license made available under the terms of the common public license v1 0
wording artistic-2.0 artistic you can redistribute it and or modify it under the terms of the artistic license 2 0
wording artistic-1.0-perl perl this (?:program|library|module) is free software you can redistribute it and or modify it under the same terms as perl itself
wording bsl-1.0 boost distributed under the boost software license version 1 0
wording bsl-1.0 reproduce permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display
wording zlib origin the origin of this software must not be misrepresented you must not claim that you wrote the original software
wording unlicense unencumbered this is free and unencumbered software released into the public domain
wording wtfpl fuck you just do what the fuck you want to
wording beerware beer if we meet some day and you think this stuff is worth it you can buy me a beer in return
wording postgresql agreement permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
wording openssl openssl this product includes software developed by the openssl project for use in the openssl toolkit
wording ssleay cryptographic this product includes cryptographic software written by eric young
wording curl advertising except as contained in this notice the name of a copyright holder shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
wording unicode-dfs unicode permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
wording ofl-1.1 sil this font software is licensed under the sil open font license version 1 1
wording ofl-1.1 reserved no modified version of the font software may use the reserved font name
wording w3c w3c this work is being provided by the copyright holders under the (?:[^ ]+ ){0,6}w3c (?:[^ ]+ ){0,10}license
wording cc0-1.0 waived to the extent possible under law (?:[^ ]+ ){1,33}has waived all copyright and related or neighboring rights to this work
wording cc-by-4.0 attribution this work is licensed under (?:a|the) creative commons attribution 4 0 international license
wording cc-by-sa-4.0 sharealike this work is licensed under (?:a|the) creative commons attribution sharealike 4 0 international license
wording cc-by-nc-4.0 noncommercial this work is licensed under (?:a|the) creative commons attribution noncommercial 4 0 international license
wording cc-by-nd-4.0 noderivatives this work is licensed under (?:a|the) creative commons attribution noderivatives 4 0 international license
wording cc-by-nc-sa-4.0 sharealike this work is licensed under (?:a|the) creative commons attribution noncommercial sharealike 4 0 international license
wording cc-by-nc-nd-4.0 noderivatives this work is licensed under (?:a|the) creative commons attribution noncommercial noderivatives 4 0 international license
wording cc-by-sa-3.0 wikipedia text is available under the creative commons attribution sharealike license (?:[^ ]+ ){0,33}wikipedia
wording public-domain domain (?:this (?:file|code|work|software|program) is|has been|is hereby) (?:placed |released |dedicated )?(?:in|into|to) the public domain
wording proprietary prohibited unauthorized (?:copying|reproduction|distribution) (?:or (?:copying|reproduction|distribution) )?of this (?:[^ ]+ ){1,13}is strictly prohibited
wording proprietary reproduced no part of this (?:[^ ]+ ){1,10}may be reproduced (?:[^ ]+ ){1,33}without (?:[^ ]+ ){1,6}permission
wording proprietary confidential this (?:software|file|document|source code) is (?:the )?(?:proprietary and confidential|confidential and proprietary)
version gpl-1.0 gnu gnu general public license (?:version |v )?1(?: 0)?
version gpl-1.0 gplv1 gplv1
version gpl-2.0 gnu gnu general public license (?:version |v )?2(?: 0)?
version gpl-2.0 gnu gnu general public license v2(?: 0)?
version gpl-2.0-or-later gnu gnu general public license (?:version |v )?2(?: 0)? or (?:at your option any )?later
version gpl-2.0 gplv2 gplv2
version gpl-2.0 gpl gpl (?:version |v )?2(?: 0)?
version gpl-3.0 gnu gnu general public license (?:version |v )?3(?: 0)?
version gpl-3.0 gnu gnu general public license v3(?: 0)?
version gpl-3.0-or-later gnu gnu general public license (?:version |v )?3(?: 0)? or (?:at your option any )?later
version gpl-3.0 gplv3 gplv3
version gpl-3.0 gpl gpl (?:version |v )?3(?: 0)?
version lgpl-2.0 gnu gnu library general public license (?:version |v )?2(?: 0)?
version lgpl-2.1 gnu gnu lesser general public license (?:version |v )?2 1
version lgpl-2.1 gnu gnu lesser general public license v2 1
version lgpl-2.1 lgplv2 lgplv2 1
version lgpl-2.1 lgpl lgpl (?:version |v )?2 1
version lgpl-3.0 gnu gnu lesser general public license (?:version |v )?3(?: 0)?
version lgpl-3.0 gnu gnu lesser general public license v3(?: 0)?
version lgpl-3.0 lgplv3 lgplv3
version lgpl-3.0 lgpl lgpl (?:version |v )?3(?: 0)?
version agpl-3.0 affero gnu affero general public license (?:version |v )?3(?: 0)?
version agpl-3.0 affero gnu affero general public license v3(?: 0)?
version agpl-3.0 agplv3 agplv3
version agpl-3.0 agpl agpl (?:version |v )?3(?: 0)?
version gfdl-1.1 gnu gnu free documentation license version 1 1
version gfdl-1.2 gnu gnu free documentation license version 1 2
version gfdl-1.3 gnu gnu free documentation license version 1 3
version apache-1.0 apache apache (?:software )?license (?:version |v )?1 0
version apache-1.1 apache apache (?:software )?license (?:version |v )?1 1
version apache-2.0 apache apache (?:software )?license (?:version |v )?2(?: 0)?
version apache-2.0 apache apache (?:software )?license v2(?: 0)?
version apache-2.0 apache apache 2 0
version apache-2.0 asl asl 2 0
version mpl-1.0 mozilla mozilla public license (?:version |v )?1 0
version mpl-1.1 mozilla mozilla public license (?:version |v )?1 1
version mpl-2.0 mozilla mozilla public license (?:version |v )?2 0
version mpl-2.0 mpl mpl (?:version |v )?2 0
version epl-1.0 eclipse eclipse public license (?:version |v )?1 0
version epl-2.0 eclipse eclipse public license (?:version |v )?2 0
version epl-2.0 epl epl (?:v )?2 0
version cddl-1.0 distribution common development and distribution license (?:version |v )?1 0
version cddl-1.1 distribution common development and distribution license (?:version |v )?1 1
version eupl-1.1 european european union public licen[cs]e (?:version |v )?1 1
version eupl-1.2 european european union public licen[cs]e (?:version |v )?1 2
version eupl-1.2 eupl eupl (?:v )?1 2
version osl-3.0 license open software license (?:version |v )?3 0
version afl-3.0 license academic free license (?:version |v )?3 0
version artistic-1.0 artistic artistic license 1 0
version artistic-2.0 artistic artistic license 2 0
version php-3.01 php php license version 3 01
version python-2.0 python python (?:software foundation )?license (?:version )?2
version zpl-2.1 zope zope public license (?:version |v )?2 1
version lppl-1.3c latex latex project public license (?:version |v )?1 3c?
version ms-pl microsoft microsoft public license
version ms-rl reciprocal microsoft reciprocal license
version bsl-1.0 boost boost software license (?:version )?1 0
version busl-1.1 license business source license (?:version )?1 1
version sspl-1.0 license server side public license(?: version 1| v1)?
version elastic-2.0 elastic elastic license (?:version |v )?2(?: 0)?
version bsd-2-clause bsd (?:2|two) clause (?:simplified )?bsd(?: license)?
version bsd-2-clause bsd (?:simplified|freebsd) bsd license|bsd 2 clause(?: license)?
version bsd-3-clause bsd (?:3|three) clause (?:new )?bsd(?: license)?
version bsd-3-clause bsd (?:new|modified|revised) bsd license
version bsd-3-clause bsd bsd 3 clause(?: license)?
version bsd-4-clause bsd (?:original bsd|4 clause bsd|bsd 4 clause)(?: license)?
version cc0-1.0 cc0 cc0(?: 1 0)?(?: universal)?
version cc-by-1.0 cc cc by 1 0
version cc-by-2.0 cc cc by 2 0
version cc-by-2.5 cc cc by 2 5
version cc-by-3.0 cc cc by 3 0
version cc-by-4.0 cc cc by 4 0
version cc-by-sa-2.5 cc cc by sa 2 5
version cc-by-sa-3.0 cc cc by sa 3 0
version cc-by-sa-4.0 cc cc by sa 4 0
version cc-by-nc-3.0 cc cc by nc 3 0
version cc-by-nc-4.0 cc cc by nc 4 0
version cc-by-nd-3.0 cc cc by nd 3 0
version cc-by-nd-4.0 cc cc by nd 4 0
version cc-by-nc-sa-3.0 cc cc by nc sa 3 0
version cc-by-nc-sa-4.0 cc cc by nc sa 4 0
version cc-by-nc-nd-3.0 cc cc by nc nd 3 0
version cc-by-nc-nd-4.0 cc cc by nc nd 4 0
version odbl-1.0 license open (?:data commons open )?database license(?: v1 0)?
version odc-by-1.0 license open data commons attribution license(?: v1 0)?
version pddl-1.0 dedication public domain dedication and license
title gpl gnu gnu general public license
title lgpl lesser (?:gnu )?lesser general public license
title lgpl gnu gnu library general public license
title agpl affero (?:gnu )?affero general public license
title gfdl gnu gnu free documentation license
title apache apache apache (?:software )?license
title mit mit mit(?: x11| expat)? licen[cs]e
title mit expat expat license
title x11 x11 x11 license
title isc isc isc license
title bsd bsd bsd(?: style)? license
title mpl mozilla mozilla public license
title epl eclipse eclipse public license
title cddl distribution common development and distribution license
title cpl license common public license
title artistic artistic artistic license
title zlib zlib zlib(?: libpng)? license
title libpng libpng libpng license
title openssl openssl openssl license
title postgresql postgresql postgresql license
title ruby ruby ruby license
title vim vim vim license
title ijg jpeg independent jpeg group license
title ofl sil sil open font license
title ncsa ncsa (?:university of illinois )?ncsa open source license
title ecl license educational community license
title upl license universal permissive license
title wtfpl wtfpl wtfpl
title unlicense unlicense the unlicense
title cc-by attribution creative commons attribution(?: license)?
title cc-by cc cc by
title cc-by-sa cc cc by sa
title cc-by-nc cc cc by nc
title cc-by-nd cc cc by nd
title cc-by-nc-sa cc cc by nc sa
title cc-by-nc-nd cc cc by nc nd
title cc-by-sa attribution creative commons attribution share ?alike(?: license)?
title cc-by-nc attribution creative commons attribution non ?commercial(?: license)?
title proprietary eula end user license agreement eula
mention gpl gpl gpl
mention lgpl lgpl lgpl
mention agpl agpl agpl
mention creative-commons creative creative commons
mention all-rights-reserved reserved all rights reserved
"""


class Rule(NamedTuple):
    kind: str
    label: str
    word: str
    pattern: re.Pattern[bytes]
    phrase: bool = False


def _compiled(kind: str, label: str, word: str, pattern: str, phrase: bool = False) -> Rule:
    return Rule(kind, label, word, re.compile(f" (?:{pattern})(?= )".encode()), phrase)


def rules() -> list[Rule]:
    """All rules in order.  Each versioned or titled label also has a rule for its identifier tag."""
    written = [line.split(" ", 3) for line in _RULES.strip().splitlines()]
    tags = dict.fromkeys(label for _, label, _, _ in written if label not in ("proprietary", "all-rights-reserved"))
    spelled = lambda label: " ".join(re.findall("[a-z0-9]+", label))
    found = [_compiled("tag", x, "spdx", f"spdx license identifier {spelled(x)}") for x in tags]
    found += [_compiled(*parts) for parts in written]
    found += [_compiled("title", label, phrase.split()[0], phrase, True) for phrase, label in PHRASES.items()]
    return sorted(found, key=lambda r: list(KINDS).index(r.kind))


class Find(NamedTuple):
    label: str
    kind: str
    first: int  # the first word's place in the text, and the last one's
    last: int
    phrase: bool
    kept: bool


def resolve(found: list[tuple[Rule, int, int]]) -> list[tuple[Rule, int, int, bool]]:
    """The finds with whether each is kept: not if it lies within one of a stronger kind, or within a longer or earlier one of its own.

    ``found`` are rules with the start and end of their match, in the order of the rules.  Phrases neither suppress others nor are suppressed.
    """
    order = sorted((x for x in found if not x[0].phrase), key=lambda x: (-KINDS[x[0].kind], x[1] - x[2]))
    out = [(*x, True) for x in found if x[0].phrase]
    # The kept finds so far by start, each with the greatest end up to there, so that one look tells what contains a find.
    starts: list[int] = []
    ends: list[int] = []
    for rule, start, end in order:
        at = bisect_right(starts, start)
        inside = at > 0 and ends[at - 1] >= end
        out.append((rule, start, end, not inside))
        if not inside:
            starts.insert(at, start)
            ends.insert(at, max(end, ends[at - 1] if at else 0))
            for i in range(at + 1, len(ends)):
                if ends[i] >= end:
                    break
                ends[i] = end
    return out


# Words are letters, digits and all that isn't ASCII; other bytes part them.
_FOLD = np.full(256, 32, dtype=np.uint8)
for _chars in (range(48, 58), range(97, 123), range(128, 256)):
    _FOLD[list(_chars)] = list(_chars)
_FOLD[65:91] = range(97, 123)


def scanner() -> Callable[[W.Texts], tuple[np.ndarray, dict[int, list[Find]]]]:
    """A function that gives the number of words of each text of a batch, and the finds of texts with any."""
    all_rules = rules()
    names = sorted({r.word for r in all_rules})
    hashes = W.words(W.texts(pa.array(names))).hash
    order = np.argsort(hashes)
    hashes, names = hashes[order], [names[i] for i in order]
    likely = np.zeros(1 << 16, dtype=bool)
    likely[hashes & np.uint64(0xFFFF)] = True

    def scan(batch: W.Texts) -> tuple[np.ndarray, dict[int, list[Find]]]:
        folded = W.Texts(_FOLD[batch.data], batch.offsets)
        found = W.words(folded)
        at = np.flatnonzero(likely[found.hash & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(hashes, found.hash[at]), len(hashes) - 1)
        real = hashes[place] == found.hash[at]
        row = np.searchsorted(found.first, at[real], side="right") - 1
        present: dict[int, set[str]] = {}
        for key in np.unique(row * len(names) + place[real]).tolist():
            present.setdefault(key // len(names), set()).add(names[key % len(names)])
        out = {}
        for i, own in present.items():
            text = b" %b " % b" ".join(folded.data[folded.offsets[i] : folded.offsets[i + 1]].tobytes().split())
            matches = [(r, *m.span()) for r in all_rules if r.word in own for m in r.pattern.finditer(text)]
            if matches:
                spaces = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 32)
                # A match begins with the space before its first word and ends before the one after its last.
                word_at = lambda x: int(np.searchsorted(spaces, x))
                out[i] = [Find(r.label, r.kind, word_at(a), word_at(b) - 1, r.phrase, kept) for r, a, b, kept in resolve(matches)]
        return np.diff(found.first), out

    return scan


_FIND = pa.struct([("label", pa.string()), ("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("phrase", pa.bool_()), ("kept", pa.bool_())])
FOUND = "doc_id long, n_words long, found array<struct<label string, kind string, first long, last long, phrase boolean, kept boolean>>"


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_words and ``found``, with each find's label, kind and first and last word (from 0).

    Finds that another one suppresses are there, too, with ``kept`` false.  A null text is an empty one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner()
        for batch in W.portions(batches):
            n_words, found = scan(W.texts(batch["text"]))
            rows = [[x._asdict() for x in found.get(i, ())] for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(rows, pa.list_(_FIND))], names=["doc_id", "n_words", "found"]
            )

    return id_and_text(docs).mapInArrow(find, FOUND)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Each document's licenses, with the places of the common phrases and how sure the strongest find is."""
    phrases = F.filter("found", lambda x: x["phrase"])
    kept = F.filter("found", lambda x: x["kept"])
    places = F.transform(phrases, lambda x: x["first"])
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")
    sure = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))
    return find_licenses(documents(spark, root)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda x: F.element_at(sure, x["kind"]))), F.lit(0.0)).alias("score"),
    )
