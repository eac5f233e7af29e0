import re

from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import quality_rules as q

GOOD = "The river runs past the old mill, and the miller's children fish there every summer evening."
OTHER = "In winter, when ice covers its wheel, they skate to school along the frozen bank instead."


def slow_repeats(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60))
def test_repeated_words(words):
    assert q.repeated_words(words) == slow_repeats(words)


@given(st.text(alphabet="ab#| \n\t\x1cé", max_size=80))
def test_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    assert q.judge(text)[:4] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_line_rules():
    def passes(line):
        return q.line_passes(line.encode(), line.encode().split())
    assert passes(GOOD)
    assert not passes("Home | News | Contact.")
    assert not passes("a heading without an end")
    assert not passes("BUY!! NOW!! ONLY!! TODAY!!")
    assert not passes("All rights reserved.")


def test_phrases_are_whole_words():
    for line in ("a new design in oak.", "the catalog in question.", "They assign in pairs.", "Le prélog in situ."):
        assert q.line_passes(line.encode(), line.encode().split()), line
    for line in ("“Sign in”", "Log into your account.", "Subscribe today!", "Please log in.", "…sign up."):
        assert not q.line_passes(line.encode(), line.encode().split()), line


def test_long_lines_are_judged_by_their_share_of_bad_text():
    def kept(text):
        return q.judge(text)[7]
    assert kept(f"{GOOD} {OTHER} In spring")
    assert kept(f"{GOOD} {OTHER} Visitors sign in at the gate.")
    assert not kept(" ".join(["shoes bags hats"] + [f"size{i}" for i in range(40)]))
    assert not kept("Sign up or log in to read on. Our privacy policy and terms of use apply. " + GOOD)
    assert not kept("\n".join(["a heading without an end"] * 2 + ["another heading without any end at all"] * 2))


def test_clean_documents(spark, odd_docs, no_docs):
    text = "\n".join([GOOD, "Home | News | Contact", OTHER])
    mostly_menu = "\n".join([GOOD] + ["Home | News | About | Contact"] * 9)
    docs = spark.createDataFrame([(1, text, 0), (2, mostly_menu, 0), (3, None, 0)], "doc_id long, text string, n_chars long")
    kept = q.clean_documents(docs).collect()
    clean = text.replace("Home | News | Contact\n", "")
    assert [tuple(r) for r in kept] == [(1, clean, len(clean))]
    found = q.clean_documents(odd_docs)
    assert found.columns == odd_docs.columns and found.count() == 0
    assert q.clean_documents(no_docs).count() == 0


def test_clean_text_of_many_scripts_stays():
    """Made-up paragraphs: everyday words of each language, in sentences that end as its script ends them."""
    texts = {
        "।": "सुबह नदी के किनारे बच्चे खेलते हैं और बूढ़े लोग धीरे चलते हुए पुराने दिनों की बातें करते हैं",
        "۔": "صبح دریا کے کنارے بچے کھیلتے ہیں اور بوڑھے لوگ آہستہ چلتے ہوئے پرانے دنوں کی باتیں کرتے ہیں",
        "؟": "هل يلعب الأطفال كل صباح قرب النهر بينما يمشي الكبار ببطء ويتحدثون عن أيام قديمة وعن بيوتهم في المدينة البعيدة",
        "։": "առավոտյան երեխաները խաղում են գետի մոտ իսկ մեծերը դանդաղ քայլում են և խոսում են հին օրերի մասին իրենց քաղաքում",
        "።": "ልጆች ጠዋት በወንዙ ዳር ይጫወታሉ ሽማግሌዎች ደግሞ ቀስ ብለው እየሄዱ ስለ ድሮ ቀናት ያወራሉ ከዚያም ወደ ቤት ይመለሳሉ",
        "။": "ကလေးများ မနက်တိုင်း မြစ်နား မှာ ကစား ကြသည် လူကြီးများ ဖြည်းဖြည်း လမ်းလျှောက် ရင်း စကား ပြော ကြသည်",
        "។": "ក្មេងៗ លេង នៅ ក្បែរ ទន្លេ រៀងរាល់ ព្រឹក ហើយ មនុស្ស ចាស់ ដើរ យឺតៗ និយាយ អំពី ថ្ងៃ មុន",
        "": "เด็กๆ เล่น อยู่ ริม แม่น้ำ ทุก เช้า และ คนแก่ เดิน ช้าๆ พูดคุย เรื่อง วันเก่า ใน เมือง",
    }
    for mark, text in texts.items():
        words = text.split()
        paragraph = "\n".join(" ".join(words[i:] + words[:i]) + mark for i in (0, 5, 11))
        # Three short lines, then one long one.
        short = "\n".join(" ".join(words[i:i + 6]) + mark for i in range(0, len(words), 6)) + "\n" + " ".join(words[::-1]) + mark
        for sample in (short, paragraph.replace("\n", " ")):
            verdict = q.judge(sample)
            assert verdict[5] == verdict[0], (mark, sample)
        assert q.judge(short)[7], mark
