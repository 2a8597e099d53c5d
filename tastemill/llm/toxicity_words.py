"""Seed lexicon for the toxicity grammar. Additional insults are learned from labels."""

from tastemill.llm.transducers import (
    CLOSE_QUOTE,
    COMMA,
    END,
    HARM,
    INSULT,
    INTENT,
    NEGATION,
    OPEN_QUOTE,
    REPORT,
    SPEAKER,
    TARGET,
)

# Each class lists English words first, then German, French and Spanish.
WORDS_BY_CLASS = {
    INSULT: """
        asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid trash worthless
        abschaum arschloch dummkopf trottel
        abruti connard crétin imbécile
        estúpido gilipollas idiota imbécil
    """,
    HARM: """
        beat burn destroy hurt kill murder punch shoot stab strangle
        töten umbringen verletzen
        frapper tuer
        golpear matar
    """,
    INTENT: """
        going gonna i'll shall wanna want we'll will
        werde werden
        allons vais
        vamos voy
    """,
    TARGET: """
        he he's her him she she's them they they're you you're your yourself
        dich dir du euch
        toi tu vous
        eres tú usted
    """,
    SPEAKER: """
        i i've we we've
        ich wir
        j'ai je
        yo
    """,
    NEGATION: """
        ain't aren't don't hardly isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie
        jamais pas
        nadie nunca
    """,
    REPORT: """
        alleged called claimed quoted reported said says shouted told tweeted wrote
        nannte sagte schrieb
        dit écrit
        dijo escribió llamó
    """,
    END: ". ! ? ; 。 ！ ？",
    COMMA: ", ，",
    OPEN_QUOTE: "“ « „",
    CLOSE_QUOTE: "” »",
}

WORD_CLASSES = {
    word: word_class
    for word_class, words in WORDS_BY_CLASS.items()
    for word in words.split()
} | {"\n": END}
