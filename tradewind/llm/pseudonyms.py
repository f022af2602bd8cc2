"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers are permuted by a Feistel network over their digits: each round adds a
keyed hash of one half to the other half.  The permutation depends on the key
and the kind of value only, so equal values get equal pseudonyms in all
documents and stay linked, and different values stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROUNDS = 8
#: First day and number of days (a product of two equal halves) in which dates are permuted.
FIRST_DAY, DAYS = "1700-01-01", 400 * 400

_LETTER = r"\p{L}\p{M}\p{N}"
EMAIL = rf"(?<![{_LETTER}_.+-])[{_LETTER}_.+-]++@[{_LETTER}-]+(?:\.[{_LETTER}-]+)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w.]*\d)"
DATE = r"(?<![\w-])\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
#: Day and month in either order, then the year.
SHORT_DATE = r"(?<![\w/.-])(?:\d{1,2}/\d{1,2}/|\d{1,2}\.\d{1,2}\.)(?:1[89]|20)\d\d(?![\w/-])"
#: Account numbers that start with a country and two check digits, in groups of four or in one piece.
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
#: National numbers such as 123-45-6789, and ten digits in one piece.
NATIONAL = r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|[2-9]\d{9})(?![\w-])"
CARD = r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)"
#: After a plus sign, 7 to 15 digits in any grouping, up to a date or network address that follows.
ABROAD = rf"\+\(?\d(?:(?:[ .()/-]{{1,3}}(?!{DATE}|{ADDRESS}))?\d){{6,14}}(?!\w)"
PHONE = rf"{ABROAD}|(?<!\w)\(?\d{{2,4}}\)?[ .-]\d{{3,4}}[ .-]\d{{2,4}}(?:[ .-]\d{{2,4}})?(?!\w)"
ANY = "|".join([EMAIL, ADDRESS, DATE, SHORT_DATE, ACCOUNT, NATIONAL, CARD, PHONE])


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, tweak: Column) -> Column:
    """Permute the pairs of numbers below the two sizes; ``tweak`` (key and kind) selects the permutation."""
    def step(pair: Column, number: Column) -> Column:
        even = number % 2 == 0
        seen = F.when(even, pair.right).otherwise(pair.left)
        digest = F.conv(F.substring(F.sha2(F.concat_ws("|", tweak, number, seen), 256), 1, 15), 16, 10).cast("long")
        return F.struct(F.when(even, (pair.left + digest % left_size) % left_size).otherwise(pair.left).alias("left"),
                        F.when(even, pair.right).otherwise((pair.right + digest % right_size) % right_size).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permuted_digits(digits: Column, tweak: Column) -> Column:
    """Permute the strings of as many digits, at least 2 and at most 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest),
                   F.concat_ws("|", tweak, F.length(digits)))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p.left.cast("string"), half, "0"),
                                                        F.lpad(p.right.cast("string"), rest, "0")))[0]


def luhn_digit(payload: Column) -> Column:
    """The check digit that completes a card number."""
    def weighed(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), weighed), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def account_check(country: Column, rest: Column) -> Column:
    """The two check digits of an account number: the whole, turned into digits, leaves 1 when divided by 97."""
    def add(left: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(char.rlike("[0-9]"), (left * 10 + F.ascii(char) - 48) % 97).otherwise((left * 100 + letter) % 97)

    left = F.aggregate(F.split(F.concat(rest, country, F.lit("00")), ""), F.lit(0), add)
    return F.lpad((98 - left).cast("string"), 2, "0")


def refilled(form: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones in ``form``."""
    def place(char: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), r"\D", ""))
        return F.when(char.rlike(r"^[0-9]$"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(form, ""), place), "")


def respaced(form: Column, text: Column) -> Column:
    """``text``, which has no spaces, with the spaces of ``form``."""
    upto = lambda i: F.length(F.replace(F.substring(form, F.lit(1), i + 1), F.lit(" ")))
    return F.array_join(F.transform(F.split(form, ""), lambda char, i: F.when(char == " ", char).otherwise(F.substring(text, upto(i), F.lit(1)))), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``ANY``.

    - Card numbers (13 to 19 digits) keep their separators; a valid check digit
      stays valid.  Phone numbers keep their separators and a country code.
    - Network addresses become other addresses, dates other dates.
    - Account numbers keep their country, letters and spaces, and get fitting check digits.
    - The name of an email address becomes 24 hex digits derived from all of it;
      its domain stays.
    """
    tweak = lambda kind: F.lit(f"{key}|{kind}")
    digits = F.regexp_replace(value, r"\D", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = F.when(luhn_digit(payload) == F.right(digits, F.lit(1)),
                  F.transform(F.array(permuted_digits(payload, tweak("card"))), lambda p: F.concat(p, luhn_digit(p)))[0]
                  ).otherwise(permuted_digits(digits, tweak("number")))
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(/-])", 0)
    local = F.substring(value, F.length(code) + 1, F.length(value))
    phone = F.concat(code, refilled(local, permuted_digits(F.regexp_replace(local, r"\D", ""), tweak("phone"))))
    octet = lambda i: F.split(value, r"\.")[i].cast("long")
    size = F.lit(65536).cast("long")
    address = F.transform(
        F.array(feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), size, size, tweak("address"))),
        lambda p: F.concat_ws(".", F.floor(p.left / 256), p.left % 256, F.floor(p.right / 256), p.right % 256))[0]
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    side = F.lit(int(DAYS**0.5)).cast("long")
    side_days = lambda day: F.array(feistel(F.floor(day / side), day % side, side, side, tweak("date")))
    new_day = lambda day, form: F.when((day >= 0) & (day < DAYS), F.transform(side_days(day), lambda p: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (p.left * side + p.right).cast("int")), form))[0])
    since = lambda form: F.date_diff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date"))
    date = new_day(day, "yyyy-MM-dd")
    # The first order of day and month that makes a date is taken.
    short_date = F.coalesce(*[new_day(since(form), form.replace("M/d", "MM/dd").replace("d/M", "dd/MM").replace("d.M", "dd.MM").replace("M.d", "MM.dd"))
                              for form in ("M/d/yyyy", "d/M/yyyy", "d.M.yyyy", "M.d.yyyy")])
    account = F.regexp_replace(value, " ", "")
    own = F.substring(account, F.lit(5), F.length(account))
    numbers = F.regexp_replace(own, r"\D", "")
    new_own = F.when(F.length(numbers) > 1, refilled(own, permuted_digits(numbers, tweak("account")))).otherwise(own)
    country = F.left(value, F.lit(2))
    new_account = F.transform(F.array(new_own), lambda x: F.concat(country, account_check(country, x), x))[0]
    name = F.left(F.sha2(F.concat_ws("|", tweak("email"), F.lower(value)), 256), F.lit(24))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), F.concat(F.lit("user"), name, F.regexp_extract(value, "@.*$", 0)))
            .when(whole(ADDRESS), address).when(whole(DATE), F.coalesce(date, value))
            .when(whole(SHORT_DATE), F.coalesce(short_date, value)).when(whole(ACCOUNT), respaced(value, new_account))
            .when(whole(CARD), refilled(value, card))
            .otherwise(phone))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms and add ``n_replaced``, the number of values found.

    Finds email addresses, IPv4 addresses, dates, account, card, phone and
    national numbers in whole texts.  Calendar dates that do not exist, and those
    outside 1700 to 2138, stay.  A null text stays null with 0 values.  All rows and other
    columns are kept; a column named ``n_replaced`` is replaced.  The same key
    gives the same pseudonyms in every run.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    between = F.split("text", ANY, -1)
    kept = [c for c in docs.columns if c not in ("text", "n_replaced")]
    parts = docs.select(F.struct(*kept).alias("row"), "text", found.alias("found"))
    new = F.transform("found", lambda value: pseudonym(value, key))
    text = F.when(F.size("found") > 0, F.array_join(F.flatten(F.zip_with(
        between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")).otherwise(F.col("text"))
    return parts.select("row.*", text.alias("text"), F.coalesce(F.greatest(F.size("found"), F.lit(0)), F.lit(0)).alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root`` with pseudonyms for personal data.

    The key comes from the setting ``spark.tradewind.pseudonymKey``; a public
    default, good for trials only, stands in where it is unset.
    """
    key = spark.conf.get("spark.tradewind.pseudonymKey", "trial key")
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet"), key).select("doc_id", "text", "n_replaced")
