"""Find each file's licence by TF-IDF similarity to known notices, else from the nearest parent folder.

Only DataFrame functions run here: words are counted, weighted and compared in
joins and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.storage import Scratch

_GNU = {"GPL": ("General Public License", ["1", "2", "3"]), "LGPL": ("Lesser General Public License", ["2.1", "3"]), "AGPL": ("Affero General Public License", ["1", "3"])}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_notices(short: str, name: str, version: str) -> list[str]:
    return [f"This work is licensed under the GNU {name}, version {version}.", f"Licensed under the {short} version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version."]


#: Usual notices by licence identifier.
NOTICES = {
    "Apache-1.0": ["Licensed under the Apache License, Version 1.0."],
    "Apache-1.1": ["Licensed under the Apache Software License, Version 1.1."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "MIT-0": ["Released under the MIT No Attribution License."],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": ["Released under the Zero-Clause BSD License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "BSD-4-Clause": ["Released under the BSD 4-Clause License.", "All advertising materials mentioning features or use of this software must display the following acknowledgement."],
    **{f"{short}-{version if '.' in version else version + '.0'}": _gnu_notices(short, name, version) for short, (name, versions) in _GNU.items() for version in versions},
    # A notice without a version leaves the choice of version to the reader.
    "GPL-1.0-or-later": ["This work is licensed under the GNU General Public License.", "Licensed under the GPL."],
    "LGPL-2.0": ["This library is licensed under the GNU Library General Public License, version 2."],
    "LGPL-2.0-or-later": ["This library is licensed under the GNU Lesser General Public License.", "Licensed under the LGPL."],
    **{f"MPL-{v}": [f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.", f"Licensed under the Mozilla Public License, version {v}."] for v in ("1.0", "1.1", "2.0")},
    **{f"EPL-{v}": [f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{v}.", f"Licensed under the Eclipse Public License, version {v}."] for v in ("1.0", "2.0")},
    **{f"EUPL-{v}": [f"Licensed under the European Union Public Licence, version {v}.", f"Licensed under the EUPL, version {v}."] for v in ("1.1", "1.2")},
    "CDDL-1.0": ["The contents of this file are subject to the terms of the Common Development and Distribution License, version 1.0."],
    "Artistic-2.0": ["Licensed under the Artistic License 2.0."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": ["Released under the zlib License.", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely."],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain."],
    **{f"CC-{short}-{v}": [f"Licensed under CC {short} {v}.", f"This work is licensed under a Creative Commons {name} {v} {'International' if v == '4.0' else 'Unported'} License."]
       for short, name in _CREATIVE_COMMONS.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}
#: Licences whose text holds that of another one and adds conditions.
EXTENSIONS = {"BSD-2-Clause": ["BSD-3-Clause", "BSD-4-Clause"], "BSD-3-Clause": ["BSD-4-Clause"]}
#: Words that name a licence or its version.  A notice only fits a text that has all of its own.
NAMING_WORD = (r"^([1-9][0-9]*|affero|agpl|apache|artistic|boost|bsd|cc|cc0|cddl|commons|eclipse|eupl|european|general|gpl|isc|lesser|lgpl|mit|mozilla"
               r"|nc|nd|noderivatives|noncommercial|sa|sharealike|unlicense|zero|zlib)$")
#: Least cosine between a line or paragraph and a notice.
MIN_COSINE = 0.6
#: File names that speak for their whole folder.
FOLDER_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
_STATEMENT = r"(?i)licen[cs]ed?\b|copyright|permission is|permission to|redistribut|public domain|unlicense|endorse or promote|advertising materials"
#: A line break followed by a line without letters and digits.
_PARAGRAPH_END = r"\r?\n[^\p{L}\p{N}\n]*\n"


def _words(text: Column) -> Column:
    # GPLv3 and v2.0 hold their version as a word of its own.
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"v([0-9])", " v $1"), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _weights(lines: DataFrame, idf: DataFrame) -> DataFrame:
    """Sparse unit vectors of ``lines(line, text)``: one row per line and word."""
    counts = lines.select("line", F.explode(_words(F.col("text"))).alias("word")).groupBy("line", "word").count()
    weighted = counts.join(idf, "word").select("line", "word", (F.col("count") * F.col("idf")).alias("weight"))
    lengths = weighted.groupBy("line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighted.join(lengths, "line").select("line", "word", (F.col("weight") / F.col("length")).alias("weight"))


def file_licences(files: DataFrame, path: str = "path", text: str = "text", notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per distinct path: ``path``, ``licence``, ``score`` and ``source`` (``own``, ``folder`` or null).

    Every line of the whole text that speaks of rights is compared with all notices, and so is
    every paragraph, as notices are often wrapped.  The best match from ``MIN_COSINE`` on is the
    file's own licence, unless the file also matches one of its ``EXTENSIONS``.  Ties go to the
    first name in alphabetical order.  A file without one takes that of the licence file in its folder or
    the nearest folder above.  Files with neither have a null licence, as have null texts;
    rows with a null path are left out.  Rows of one path are read as one file.
    """
    spark = files.sparkSession
    rows = files.where(F.col(path).isNotNull()).select(F.col(path).alias("path"), F.col(text).alias("text"))
    wrapped = F.filter(F.split("text", _PARAGRAPH_END), lambda p: p.contains("\n"))
    scratch = Scratch(spark)
    stating = rows.where(F.col("text").rlike(_STATEMENT)).select("path", F.explode(F.concat(F.split("text", r"\r?\n"), wrapped)).alias("text")).where(F.col("text").rlike(_STATEMENT))
    lines = scratch.store("lines", stating.select("path", "text", F.sha2("text", 256).alias("digest")))
    # Most notices are repeated word for word, so each distinct line is compared once.
    # The joins on words carry its number, which is a fraction of the size of a digest.
    distinct = scratch.store("distinct", lines.groupBy("digest").agg(F.count("*").alias("uses"), F.first("text").alias("text")).withColumn("line", F.monotonically_increasing_id()))
    known = spark.createDataFrame([(name, f"{name} {k}", notice) for name, own in (notices or NOTICES).items() for k, notice in enumerate(own)], "licence string, line string, text string")
    used = distinct.select("uses", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(F.sum("uses").alias("lines"))
    total = distinct.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("total"))
    vocabulary = used.select("word").unionByName(known.select(F.explode(_words(F.col("text"))).alias("word"))).distinct()
    idf = vocabulary.join(used, "word", "left").join(F.broadcast(total)).select("word", (1 + F.log((1 + F.col("total")) / (1 + F.coalesce("lines", F.lit(0))))).alias("idf"))
    names = F.size(F.filter(F.array_distinct(_words(F.col("text"))), lambda w: w.rlike(NAMING_WORD))).alias("names")
    notice_weights = _weights(known.select("line", "text"), idf).join(known.select("line", "licence", names), "line").select("word", "licence", "names", F.col("line").alias("notice"), F.col("weight").alias("notice_weight"))
    # The notices are arguments of this function, so their words are few whatever the files hold.
    cosines = _weights(distinct.select("line", "text"), idf).join(F.broadcast(notice_weights), "word").groupBy("line", "licence", "notice", "names").agg(
        F.sum(F.col("weight") * F.col("notice_weight")).alias("score"), F.count_if(F.col("word").rlike(NAMING_WORD)).alias("named"))
    best = cosines.where((F.col("score") >= MIN_COSINE) & (F.col("named") == F.col("names"))).groupBy("line").agg(F.min(F.struct((-F.round("score", 6)).alias("order"), "licence")).alias("best"))
    matched = scratch.store("matched", distinct.select("line", "digest").join(best, "line").select("digest", "best"))
    stated = lines.select("path", "digest").join(matched, "digest").groupBy("path").agg(F.collect_set("best").alias("all"))

    def extended(best: Column) -> Column:
        return F.coalesce(*[F.when(best["licence"] == name, F.arrays_overlap("all.licence", F.array(*map(F.lit, more)))) for name, more in EXTENSIONS.items()], F.lit(False))

    own = scratch.store("own", stated.select("path", F.array_min(F.filter("all", lambda best: ~extended(best))).alias("best")).select("path", F.col("best.licence").alias("licence"), (-F.col("best.order")).alias("score")))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    speaking = own.where(F.col("path").rlike(FOLDER_FILE)).groupBy(folder.alias("folder")).agg(F.min(F.struct((-F.col("score")).alias("order"), "licence")).alias("given"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    paths = rows.select("path").distinct()
    folders = paths.select(folder.alias("own_folder"), F.explode(F.array_distinct(above)).alias("folder")).distinct()
    nearest = folders.join(speaking, "folder").groupBy("own_folder").agg(F.max_by("given", F.length("folder")).alias("given"))
    found = paths.join(own, "path", "left").withColumn("own_folder", folder).join(nearest, "own_folder", "left")
    source = F.when(F.col("licence").isNotNull(), "own").when(F.col("given").isNotNull(), "folder")
    return found.select("path", F.coalesce("licence", "given.licence").alias("licence"), F.coalesce("score", -F.col("given.order")).alias("score"), source.alias("source"))
