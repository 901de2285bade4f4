"""Stop words, whose frequency in a text distinguishes prose from lists, menus and noise."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he her his i if in is it its not of"
    " on or she that the their there they this to was we were which will with would you",
    "de": "aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich"
    " im in ist mit nach nicht oder sich sie sind und von war wie wird zu",
    "fr": "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par"
    " pas plus pour que qui se son sont sur un une vous",
    "es": "al como con de del el en es esta la las le lo los más no o para pero por que se si su"
    " sus un una y ya",
}

STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())
