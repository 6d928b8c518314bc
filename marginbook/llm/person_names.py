"""Per-script reference data for detecting personal names and generating synthetic ones."""

from __future__ import annotations

import string
from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """The alphabet and common names of one writing system. Word lists are space-separated."""

    # The script's letters, as the body of a regex character class.
    letters: str
    consonants: str
    vowels: str
    initials: str
    female_names: str
    male_names: str
    titles: str
    family_names: str = ""
    # (masculine, feminine) family-name suffixes. Synthetic names use the first pair.
    family_endings: tuple[tuple[str, str], ...] = (("", ""),)


# Common names, titles and family-name suffixes for the Latin, Cyrillic and Greek scripts.
SCRIPTS = (
    Script(
        letters="A-Za-zÀ-ÖØ-öø-ɏ",
        consonants="bcdfghklmnprstvw",
        vowels="aeiou",
        initials=string.ascii_uppercase,
        female_names="Alice Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Hannah"
        " Isabel Jane Jennifer Jessica Julia Keiko Laura Linda Lucía Margaret Maria Marie Mary"
        " Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan Yoko",
        male_names="Andreas Antonio Bob Carlos Charles Daniel David François George Hiroshi James"
        " Javier John José Joseph Juan Kevin Klaus Luis Michael Miguel Nicolas Paul Peter Philippe"
        " Pierre Richard Robert Stefan Takeshi Thomas William Wolfgang",
        titles="Dr Frau Herr Mlle Mme Mr Mrs Ms Prof Sr Sra Srta",
        family_names="Brown Davis Dubois Garcia Johnson Jones Lopez Martin Martinez Miller Müller"
        " Rodriguez Schmidt Schneider Smith Taylor Williams Wilson",
    ),
    Script(
        letters="А-яЁё",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        initials="АБВГДЕЖЗИКЛМНОПРСТУФХЭЮЯ",
        female_names="Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male_names="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        titles="г-жа г-н господин госпожа",
        family_endings=(("ов", "ова"), ("ев", "ева"), ("ин", "ина"), ("ский", "ская")),
    ),
    Script(
        letters="Ά-ώ",
        consonants="βγδζκλμνπρτφ",
        vowels="αειου",
        initials="ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧ",
        female_names="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        male_names="Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
        titles="κυρία κύριος",
        family_endings=(("όπουλος", "οπούλου"), ("άκης", "άκη")),
    ),
)

# Lowercase particles that may appear within a name.
PARTICLES = "al bin da de del der di du la van von"


@dataclass(frozen=True)
class HanNames:
    """Components of names in Han characters: a family name directly followed by a given name."""

    family_names: str
    female_characters: str
    male_characters: str
    honorifics: str


# Common Japanese and Chinese family names, given-name characters and honorifics.
HAN_NAMES = (
    HanNames(
        family_names="佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村 小林 加藤 吉田 山田 佐々木 松本 井上 木村",
        female_characters="子美花香奈恵愛優菜結衣咲",
        male_characters="太郎一健翔介雄浩誠拓也樹",
        honorifics="さん 様 氏 君 先生",
    ),
    HanNames(
        family_names="王 李 张 刘 陈 杨 黄 赵 吴 周 徐 孙 马 朱 胡 郭 何 林 罗 郑",
        female_characters="芳娜敏静丽艳娟秀英玲婷霞",
        male_characters="伟强磊军勇杰涛明超刚鹏辉",
        honorifics="先生 女士 小姐 老师",
    ),
)
