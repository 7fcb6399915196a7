"""Stop words by language. They are frequent in prose but rare in lists, tables and noise."""

STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu",
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "es": "a al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au avec dans de des du en est et il la le les par pas pour que qui sur un une",
}
