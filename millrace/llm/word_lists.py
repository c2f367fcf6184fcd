"""Default word lists for rules and classifiers."""

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    our she so that the their there they this to was we were when which who will with would you your
    als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht
    oder sich sie sind und von war wie wir wird zu zum
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se son sont
    sur un une vous
    al como con del el este ha las lo los más no o para pero por su sus una y
    """.split())

# Common insults and profanities in the same languages.
ABUSIVE_WORDS = frozenset("""
    asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag shit stupid trash worthless
    abschaum arschloch dummkopf mistkerl schwachkopf trottel vollidiot
    abruti connard crétin enfoiré imbécile salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
    """.split())
