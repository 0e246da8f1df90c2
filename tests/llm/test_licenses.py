"""License phrases against a plain search over the words."""

import os
import re

from cytospark.llm.licenses import PHRASES, license_notices, licenses_in_documents

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_search(rows):
    out = []
    for doc, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        out.append((doc, len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    return sorted(out, key=str)


def base(df):
    return sorted((tuple(r)[:6] for r in df.collect()), key=str)


def test_made_up_texts(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0. Apache license! CC-BY cc by cc BY"),
        (2, "gnu general public license gnu general public gnu general public license license mit license"),
        (3, "released under the very same MIT License by us"),
        (4, "É apache\nlicense é"),
        (5, None),
        (6, ""),
        (7, " -- "),
        (8, "mit"),
        (9, "cc " * 3000 + "by " * 3000),
        (9, "mit license"),
        (None, "mit license"),
        (None, None),
        (10, "permission hereby granted, free of charge, to any person obtaining one copy"),
        (8, "mit"),
        (11, "mit license mit license"),
        (11, "mit license mit license"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, labels string")
    got = license_notices(docs)
    assert base(got) == plain_search(rows)
    labels = {r.doc_id: r.labels for r in got.collect()}
    assert labels[1] == "apache,apache-2.0,cc-by"
    assert labels[3] == labels[8 + 3] == "mit"
    assert license_notices(docs.limit(0)).count() == 0


def test_words_that_tell_licenses_apart(spark):
    want = {
        "licensed under the GNU General Public License version 2": "gpl,gpl-2.0",
        "licensed under the GNU General Public License, version 3 or later": "gpl,gpl-3.0",
        "release 1.4 under the GNU General Public License version 3": "gpl,gpl-3.0",
        "licensed under the GNU General Public License version 4": "gpl",
        "licensed under the GNU Lesser General Public License version 3": "lgpl",
        "licensed under the GNU Affero General Public License version 3": "",
        "licensed under CC BY 4.0": "cc-by,cc-by-4.0",
        "licensed under a CC BY 4.0 license": "cc-by,cc-by-4.0",
        "licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "licensed under CC BY-NC-SA 4.0": "cc-by",
        "licensed under the Apache License, Version 2 (the License)": "apache,apache-2.0",
        "licensed under the Apache License, Version 2.1": "apache",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this": "mit",
        "Permission is hereby granted free of charge to any person who is obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "boost",
        "Permission is not granted free of charge to any person obtaining a copy": "",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Redistribution and use of it in source and binary forms, with or without modification, are permitted": "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are not permitted": "",
        "This is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
        "released under the MIT license, and not subject to the terms of the Mozilla Public License": "mit",
        "licensed under CC BY 4.0 and, for code, licensed under the GNU General Public License version 2": "cc-by,cc-by-4.0,gpl,gpl-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_notices(docs).collect()} == dict(enumerate(want.values()))


def test_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = licenses_in_documents(spark, folder)
    assert base(got) == plain_search(rows)
    assert got.where("n_base > 0").count() > 0
