"""Edge-case tables for a small test warehouse. All names, posts and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta

from featureloom.models.passenger_features import TITLE_CODES

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
MONDAY = datetime(2025, 3, 3)
PASSENGER_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
EXPORT_HEADER = '"id","title","content","tags"\n'

LABELED_FILES = {
    7: [
        PASSENGER_HEADER,
        '1,0,3,"Alder, Mr. Tom",male,23,1,0,A/1 100,7.5,,S',
        '2,1,1,"Birch, Mrs. Ann (""Nan"")",female,43,1,0,PC 200,100,C1 C2,C',
        '2,1,1,"Birch, Mrs. Ann (""Nan"")",female,43,1,0,PC 200,100,C1 C2,C',
        '"3","1","3","Cedar,  Mlle . Eva","female","13","0","0","300","10","",""',
        '-4,0,x,"Dogwood, Jr, Mr. Ian",,,2147483648,-1,400,,,q ',
        "005,1,1,Elm, Male,1e1, 1,+1,500,0.5,B7,",
        '6,0,2,"Fir\\, Rev",male,60.,0,0,"6\\",-3.25,,S',
        f'{LARGEST},1,2,"Gum, Master. Sam",male,.5,4,2,700,NaN,,S',
        f'{LARGEST + 1},1,2,"Gum, Master. Sam",male,0.5,4,2,700,20,,S',
        PASSENGER_HEADER,
        "",
        " ",
        "#comment,1,3,x,male,1,0,0,1,1,,S",
        '8,2,3,"Hazel, Ms. Joy",female,18,0,0,800,8,,Q',
        '8,,3,"Hazel, Ms. Joy",female,18,0,0,800,8,,Q',
        ',1,3,"Hazel, Ms. Joy",female,18,0,0,800,8,,Q',
        ' 9,0,2,"Ivy, Dr. Ned",male,34,0,1,900,31,,C',
        "9,0,2,Ivy, Dr. Ned,male,34,0,1,900,31,,C",
        '9,0,2,Ivy "Ned",male,34,0,1,900,31,,C',
        '9,0,2,"Ivy, Dr. Ned",male,34,0,1,900,31,,"C',
        '9,0,2,"Ivy, Dr. Ned",male,34,0,1,900,31,',
    ],
    -2: [
        "not a header",
        PASSENGER_HEADER,
        "not a header",
        "10,1,1,,female,0,0,0,,0,,S",
    ],
    3: [PASSENGER_HEADER, PASSENGER_HEADER],
    4: [
        "",
        "x",
        "",
        f'11,0,3,"{"Juniper " * 3000}, Mr. {'""' * 3000}",male,150,0,0,1,8,,S',
    ],
}
UNLABELED_FILES = {
    1: [
        PASSENGER_HEADER.replace("Survived,", ""),
        '20,3,"Larch, Mr. Ole",male,41,5,0,1,7.25,,Q',
        '20,3,"Larch, Mr. Ole",male,41,5,0,1,7.25,,Q',
        '21,4,"Maple, Prof. Ada",other,,0,0,2,,,X',
        "22,,,,,,,,,,",
        '23,1,3,"Oak, Mr. Ed",male,1,0,0,3,8,,S',
        'x,3,"Oak, Mr. Ed",male,1,0,0,3,8,,S',
        "",
    ]
}

POSTS = [
    (
        1,
        "Why is DNA a helix?",
        "<p>The double\nhelix, of <b>DNA</b>.</p>\n",
        "dna structure",
    ),
    (
        1,
        "Why is DNA a helix?",
        "<p>The double\nhelix, of <b>DNA</b>.</p>\n",
        "dna structure",
    ),
    (1, "Why a helix, again?", "<p>Edited helix</p>", None),
    (
        2,
        "Cells don't\tdivide",
        '<p>Salt &amp;amp; water: "in","flux"&nbsp;&lt;b&gt;</p>',
        "Cell",
    ),
    (
        4,
        "RNA, RNA-seq and RNA",
        '<SCRIPT>t="</p>";</script >pH < 7<!-- x -->',
        " rna  rna dna",
    ),
    (5, "What is it?", "", ""),
    (6, None, None, "  "),
    (
        7,
        "?!",
        "<style>unclosed <a\nhref='x'>helix</a> <!-- open <scripted>salt <i",
        None,
    ),
    (-5, "ÜBER Straße ケ 🧪 “salt”", "a\r\n\fb\x0bc &copy;&mdash; rna", "é dna cell"),
    (10, "<b>markup</b> in a title", "helix " * 20_000, "structure"),
    (11, "the", None, "silent"),
    (LARGEST, "unheard words only", "nowhere else", None),
]

EXPORTS = [
    (1, MONDAY, ""),
    (2, MONDAY, EXPORT_HEADER),
    (
        3,
        MONDAY + timedelta(hours=2),
        EXPORT_HEADER
        + '"1","Newest ""one""","a\r\nb ""\n"" c","helix"\n'
        + '"2","Now untagged","",""\n'
        + '"30","Three","fields"\n'
        + EXPORT_HEADER
        + '"31","Five","fields","a","b"\n'
        + '"x","Lettered id","","a"\n'
        + '"","No id","","a"\n'
        + '"32"," back\\","in"",""flux","a a B"\n'
        + '"32","Same id, later","\n\n","last"',
    ),
    (
        -4,
        MONDAY + timedelta(hours=1),
        EXPORT_HEADER
        + '"1","Stale","","old"\n"2","Stale too","","old"\n"33","Cut","off","in ta',
    ),
    (
        5,
        MONDAY + timedelta(hours=2),
        EXPORT_HEADER + '"32","Higher file id","ü🧪","tie"\n"',
    ),
    (
        6,
        MONDAY,
        EXPORT_HEADER + f'"34","Long","{'line ""quoted""\n' * 5000}","long"\n\n',
    ),
    (7, MONDAY, EXPORT_HEADER + '"10","Cut off","after a comma",'),
]


def generate_passengers(count, seed):
    """Generate passenger rows with a high rate of nulls, NaNs and other edge-case values."""
    choice = random.Random(seed).choice
    names = [
        "A, Mr. B",
        "C,Miss. D",
        "E, MR. F",
        "G, the Countess. H",
        "Ï 🧪",
        "J, K, L.",
        "",
        None,
    ]
    ages = [None, 0.0, -1.0, 0.5, 13.0, 17.99, 29.0, 43.0, 999.0, math.nan, math.inf]
    fares = [
        None,
        0.0,
        -0.0,
        -6.5,
        0.5,
        7.9432,
        7.9433,
        15.0,
        31.6228,
        512.3,
        math.nan,
        -math.inf,
    ]
    return [
        (
            7 * index - 100,
            choice([0, 0, 1, 1, 1, None, 9]),
            choice([1, 2, 3, 10, None]),
            choice(names),
            choice(["male", "female", "Male", "", None]),
            choice(ages),
            choice([0, 1, None]),
            choice([0, 2]),
            choice(["1", "PC 2", "é", "Z", "", None]),
            choice(fares),
            choice(["C1 C2", "", None]),
            choice(["S", "C", "C", "Q", "s", "C ", "", None]),
        )
        for index in range(count)
    ]


def generate_impressions(count, seed):
    """Generate ad rows with sparse positions and one null, one constant and two huge integer features."""
    rng = random.Random(seed)
    positions = [SMALLEST, LARGEST, *rng.sample(range(-(2**40), 2**40), count - 2)]
    return [
        (
            position,
            rng.choice([0, 0, 1]),
            None,
            5,
            2**40 * rng.randrange(9),
            SMALLEST if index == 0 else 2**62 + index,
            *[rng.choice([None, -3, 0, 1, 9, 10, 99, 12345]) for _ in range(9)],
            None,
            "same",
            f"{index:08x}",
            *[
                rng.choice([None, "", "00000e10", "AB", "ab", "é", "🧪", "￮"])
                for _ in range(23)
            ],
        )
        for index, position in enumerate(positions)
    ]


def make_ad_line(label="1", integer="7", category="00000e10", n_categories=26):
    return "\t".join([label, integer, *[""] * 12, category, *[""] * (n_categories - 1)])


AD_LINES = [
    make_ad_line(),
    make_ad_line(),
    make_ad_line("0", "", ""),
    make_ad_line("0", str(SMALLEST), '"quoted'),
    make_ad_line("1", "0" * 30 + "5", "ABCDEF01"),
    *[
        make_ad_line(integer=text)
        for text in (str(LARGEST + 1), "1.5", " 1", "+1", "-", "٣")
    ],
    *[make_ad_line(label=text) for text in ("", "2", "01")],
    make_ad_line(n_categories=25),
    make_ad_line(n_categories=27),
    make_ad_line().replace("\t", " "),
    "",
]


def _numbered_lines(files):
    lines = [
        (file_id, 3 * n + 2, line)
        for file_id in files
        for n, line in enumerate(files[file_id])
    ]
    return lines[::-1]


_AD_LOG_ROWS = [
    (5 * n - 9, MONDAY + timedelta(minutes=15 * n), line)
    for n, line in enumerate(AD_LINES)
]
TABLES = {
    "labeled_lines": _numbered_lines(LABELED_FILES),
    "unlabeled_lines": _numbered_lines(UNLABELED_FILES),
    "labeled_passengers": generate_passengers(90, seed=1)
    + generate_passengers(20, seed=1),
    "unlabeled_passengers": [
        (row[0], *row[2:]) for row in generate_passengers(30, seed=2)
    ]
    + [(LARGEST, 4, "M, Prof. N", "other", 30.0, 8, 8, "9", 9.0, None, "X")],
    "title_groups": list(TITLE_CODES.items()),
    "forum_posts": POSTS,
    "post_files": EXPORTS,
    "stop_words": [(word,) for word in "a and don't in is it of the what why".split()],
    "ad_impressions": generate_impressions(57, seed=3),
    "ad_log_lines": _AD_LOG_ROWS[::-1] + _AD_LOG_ROWS[:7],
}
