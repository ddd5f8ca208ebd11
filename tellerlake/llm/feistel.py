"""Format-preserving encryption: keyed permutations of integer ranges, tuples and strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class FeistelCipher:
    """An alternating Feistel network with cycle walking. Set ``inverse`` to decrypt.

    The round function is SHAKE-256 over the key, a tweak identifying the value type, the domain
    size, the round index and one half. Different tweaks produce independent permutations.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._steps = range(ROUNDS)[::-1] if inverse else range(ROUNDS)
        self._sign = -1 if inverse else 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` through a keyed permutation of ``range(domain_size)``."""
        modulus = math.isqrt(domain_size - 1) + 1
        digest_size = modulus.bit_length() // 8 + 9
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in self._steps:
                message = f"{tweak}|{domain_size:x}|{round_idx}|{halves[1 - round_idx % 2]:x}".encode()
                offset = int.from_bytes(
                    hashlib.shake_256(self._key + message).digest(digest_size)
                )
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + self._sign * offset
                ) % modulus
            value = halves[0] * modulus + halves[1]
            # modulus**2 can slightly exceed the domain size, so cycle-walk until back in range.
            if value < domain_size:
                return value

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Map a tuple through a keyed permutation of the Cartesian product of ``domains``."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def characters(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute text, keeping each character in its alphabet. Other characters are unchanged."""
        domains = {
            index: alphabet
            for index, character in enumerate(text)
            for alphabet in alphabets
            if character in alphabet
        }
        permuted = self.choices(
            [text[index] for index in domains], list(domains.values()), tweak
        )
        replacements = dict(zip(domains, permuted))
        return "".join(
            replacements.get(index, character) for index, character in enumerate(text)
        )
