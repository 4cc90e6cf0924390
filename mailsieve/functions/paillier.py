"""Scalar arithmetic for Paillier encryption (1999) with generator n + 1. This implementation has not been audited.

Multiplying ciphertexts modulo n^2 adds their plaintexts, and raising one to a power scales its plaintext. Keys and
ciphertexts are stored as unsigned big-endian integers, and a residue above n / 2 represents a negative number.
"""

import math
import secrets
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import islice

from mailsieve.functions.powers import mod_pow, mod_products

# Batch size for weighted sums and size of the parsed-ciphertext cache. Bounds memory use for sums of any length.
_ADDENDS_AT_ONCE = 2**14


class PublicKey:
    """Paillier public key for encryption and homomorphic operations."""

    def __init__(self, modulus: bytes):
        self.n = int.from_bytes(modulus)
        self.n_squared = self.n**2
        self._read = lru_cache(_ADDENDS_AT_ONCE)(int.from_bytes)

    def encrypt(self, plaintext: int) -> bytes:
        """Encrypt a signed integer with fresh, cryptographically secure randomness."""
        if 2 * abs(plaintext) >= self.n:
            raise OverflowError(
                "a number is too large for the key that should encrypt it"
            )
        return self._write((1 + plaintext * self.n) * self._uniform_noise())

    def refresh(self, ciphertext: bytes) -> bytes:
        """Re-randomize a ciphertext without changing its plaintext."""
        return self._write(int.from_bytes(ciphertext) * self._uniform_noise())

    def is_sound(self, ciphertext: bytes | None) -> bool:
        """Check whether the bytes are a valid ciphertext: less than n^2 and coprime to n."""
        value = int.from_bytes(ciphertext or b"")
        return value < self.n_squared and math.gcd(value, self.n) == 1

    def weighted_sum(self, addends: Iterable[tuple[bytes, int]]) -> bytes:
        """Return the encrypted weighted sum of (valid ciphertext, plaintext weight) pairs, without re-randomizing."""
        total = 1
        parse = self._read
        addends = iter(addends)
        while batch := list(islice(addends, _ADDENDS_AT_ONCE)):
            terms = [
                (parse(ciphertext), weight)
                for ciphertext, weight in batch
                if weight > 0
            ]
            if negative_terms := [
                (parse(ciphertext), -weight)
                for ciphertext, weight in batch
                if weight < 0
            ]:
                terms.append(
                    (
                        pow(
                            product_of_powers(negative_terms, self.n_squared),
                            -1,
                            self.n_squared,
                        ),
                        1,
                    )
                )
            total = product_of_powers([*terms, (total, 1)], self.n_squared)
        return self._write(total)

    def sums(
        self, ciphertexts: Sequence[bytes], index_lists: Sequence[Sequence[int]]
    ) -> list[bytes]:
        """Return the encrypted sum of the valid ciphertexts selected by each index list, without re-randomizing."""
        return list(
            map(
                self._write,
                mod_products(
                    list(map(int.from_bytes, ciphertexts)), index_lists, self.n_squared
                ),
            )
        )

    def _uniform_noise(self) -> int:
        """Return a uniformly random encryption of zero."""
        while math.gcd(nonce := secrets.randbelow(self.n), self.n) != 1:
            pass
        return mod_pow(nonce, self.n, self.n_squared)

    def _write(self, value: int) -> bytes:
        return (value % self.n_squared).to_bytes((self.n_squared.bit_length() + 7) // 8)


class PrivateKey(PublicKey):
    """Paillier private key. Decrypts modulo each prime (CRT), which is several times faster than modulo n^2."""

    def __init__(self, prime_p: bytes, prime_q: bytes):
        self._p = int.from_bytes(prime_p)
        self._q = int.from_bytes(prime_q)
        super().__init__((self._p * self._q).to_bytes(len(prime_p) + len(prime_q)))
        self._inverse_of_other = {
            self._p: pow(self._q, -1, self._p),
            self._q: pow(self._p, -1, self._q),
        }

    def decrypt(self, ciphertext: bytes) -> int:
        """Decrypt a valid ciphertext to a signed integer."""
        modulo_p = self._remainder(ciphertext, self._p)
        modulo_q = self._remainder(ciphertext, self._q)
        return _to_signed_residue(
            modulo_q
            + self._q * (modulo_p - modulo_q) * self._inverse_of_other[self._p],
            self.n,
        )

    def _remainder(self, ciphertext: bytes, prime: int) -> int:
        power = mod_pow(int.from_bytes(ciphertext), prime - 1, prime**2)
        return -(power // prime) * self._inverse_of_other[prime] % prime


def generate_key_pair(n_bits: int) -> tuple[bytes, bytes, bytes]:
    """Generate an ``n_bits``-bit modulus and its two prime factors. ``n_bits`` must be a multiple of 16 and >= 256."""
    if n_bits < 256 or n_bits % 16:
        raise ValueError("a key needs a multiple of 16 bits, and at least 256")
    p = q = _random_prime(n_bits // 2)
    while math.gcd(p - 1, q - 1) != 2:
        q = _random_prime(n_bits // 2)
    return (
        (p * q).to_bytes(n_bits // 8),
        p.to_bytes(n_bits // 16),
        q.to_bytes(n_bits // 16),
    )


def product_of_powers(powers: Sequence[tuple[int, int]], modulus: int) -> int:
    """Compute a modular multi-exponentiation with small positive exponents, sharing squarings across bases."""
    halved = [(base, exponent >> 1) for base, exponent in powers if exponent > 1]
    product = product_of_powers(halved, modulus) ** 2 if halved else 1
    for base, exponent in powers:
        if exponent & 1:
            product = product % modulus * base
    return product % modulus


def _to_signed_residue(value: int, modulus: int) -> int:
    residue = value % modulus
    return residue - modulus if 2 * residue > modulus else residue


def _random_prime(n_bits: int) -> int:
    """Generate a probable prime. Candidates are 3 modulo 4, so each Miller-Rabin round is a single exponentiation."""
    while True:
        candidate = secrets.randbits(n_bits) | 3 << (n_bits - 2) | 3
        witnesses = (2 + secrets.randbelow(candidate - 3) for _ in range(40))
        if all(
            pow(witness, candidate // 2, candidate) in (1, candidate - 1)
            for witness in witnesses
        ):
            return candidate
