"""Tests for model inference jobs. All prompts, responses and tokens are synthetic."""

import json
import sys
import urllib.error
import uuid
from collections import Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from tagloom import schemas
from tagloom.functions.strict_json import with_parsed_json
from tagloom.models.hosted import HostedModel
from tagloom.models.service import GenerationSettings, ModelService
from tagloom.operators import compliance, prompts
from tagloom.plans import copywriting
from tests.builders import (
    CUSTOMERS_SCHEMA,
    MORNING,
    expected_rows,
    make_groups_df,
    collect_rows,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingModel:
    """Fake model that echoes prompts, raises on those containing 'broken', and records each call in a file."""

    def __init__(self, folder):
        self.folder = folder

    def connect(self, settings):
        assert settings == GenerationSettings(
            temperature=0.5, top_k=40, top_p=0.5, max_output_tokens=1024
        )
        return self.answer

    def answer(self, prompt, system_text):
        (self.folder / f"{uuid.uuid4()}.call").write_text(prompt)
        if "broken" in prompt:
            raise TimeoutError("no answer")
        return f'\n "{prompt}"\N{NO-BREAK SPACE}'

    def calls(self):
        return Counter(file.read_text() for file in self.folder.glob("*.call"))

    @property
    def service(self):
        return ModelService("recorder", self.connect, tasks=2)


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path)


def test_prompt_uses_first_ten_tags_and_inserts_values_literally(table):
    groups_df = table(
        "tags array<string>, note string",
        ([*"abcdefghi", None, "k"], "{tags} %s"),
        (None, None),
    )
    rendered_df = prompts.render_prompts(groups_df, "{{{tags}}} {note}")
    assert collect_rows(rendered_df, "prompt_text") == expected_rows(
        ("{a,b,c,d,e,f,g,h,i} {tags} %s",), ("{} ",)
    )


def test_refresh_caches_responses_retries_failures_and_keeps_old_copy_on_error(
    spark, store, model
):
    store.marketing_groups.replace(
        make_groups_df(spark, a=["x"], b=["x"], c=["broken"])
    )
    for _ in range(2):
        copywriting.refresh_copy(store, model.service, template="{tags}")
    assert model.calls() == {"x": 1, "broken": 2}
    assert collect_rows(
        store.marketing_groups.read(), "prompt", "marketing_copy"
    ) == expected_rows(("topic a", '"x"'), ("topic b", '"x"'), ("topic c", "old c"))
    assert ("TimeoutError('no answer')",) in collect_rows(
        store.model_answers.read(), "error"
    )

    copywriting.refresh_copy(
        store, replace(model.service, edition="2"), template="{tags}"
    )
    assert model.calls()["x"] == 2


def test_only_listed_groups_are_sent_to_the_model(spark, store, model):
    store.marketing_groups.replace(make_groups_df(spark, a=["x"], b=["y"]))
    refreshed_df = copywriting.refresh_copy(
        store, model.service, ["a", "a", "B", " b", "unknown"], "{tags}"
    )
    assert collect_rows(refreshed_df, "marketing_copy", "outcome") == expected_rows(
        ('"x"', "generated"), ("old b", "not_listed")
    )
    assert model.calls() == {"x": 1}


@pytest.mark.parametrize("ids", ["a", ["a", None], [1]])
def test_group_ids_must_be_a_list_of_strings(spark, ids):
    with pytest.raises(TypeError):
        prompts.select_groups(make_groups_df(spark, a=[]), ids)


def test_personalize_copy_calls_model_once_per_distinct_prompt(
    spark, store, table, model
):
    customers_df = table(
        CUSTOMERS_SCHEMA,
        *((f"c{n}", ["x", f"own{n}", "y" * (n % 2)]) for n in range(40)),
    )
    for _ in range(2):
        copy_df = copywriting.personalize_copy(
            store,
            customers_df,
            make_groups_df(spark, g=["y", "x"]),
            model.service,
            "{tags}",
        )
    assert collect_rows(copy_df, "marketing_copy") == {('"x"',): 20, ('"x,y"',): 20}
    assert model.calls() == {"x": 1, "x,y": 1}


def test_batch_inference_commits_in_chunks_and_skips_processed_requests(
    store, table, model
):
    prompt_texts = ["broken", "", *map(str, range(6))]
    requests_df = prompts.build_requests(
        table("request_id bigint, prompt_text string", *enumerate(prompt_texts))
    )
    service = replace(model.service, calls_per_commit=3)
    output_path = store.path("responses")
    copywriting.run_batch_inference(
        requests_df.filter("request_id < 3"), output_path, service
    )
    report = copywriting.run_batch_inference(
        requests_df.union(requests_df), output_path, service
    )

    assert report.outcomes == {"ok": 6, "failed": 1, "invalid": 1}
    assert report.responses.version() == 3
    assert model.calls() == dict.fromkeys(filter(None, prompt_texts), 1)


def test_rematch_stays_committed_when_model_is_unreachable(spark, store, table):
    def fail_to_connect(settings):
        raise ConnectionError

    store.marketing_groups.replace(make_groups_df(spark, g=["x"]))
    store.run_status.replace(table(schemas.RUN_STATUS, ("20250301", True)))
    store.customer_tags.replace_partitions(
        table(schemas.CUSTOMER_TAGS, ("c", ["x"], "20250301"))
    )
    with pytest.raises(PySparkException):
        copywriting.rematch_with_fresh_copy(
            store, ModelService("down", fail_to_connect, tasks=1), MORNING
        )
    assert collect_rows(
        store.assignment_log.read(), "cust_uuid", "group_uuid"
    ) == expected_rows(("c", "g"))
    assert collect_rows(
        store.marketing_groups.read(), "marketing_copy"
    ) == expected_rows(("old g",))


def test_cached_responses_are_not_shared_between_models(spark, store, model):
    store.marketing_groups.replace(make_groups_df(spark, a=["x"]))
    copywriting.refresh_copy(store, model.service, template="{tags}")
    other_service = ModelService(
        "other", lambda settings: lambda prompt, system_text: "its own", tasks=1
    )
    assert collect_rows(
        copywriting.refresh_copy(store, other_service, template="{tags}"),
        "marketing_copy",
    ) == expected_rows(("its own",))


def test_daily_requests_are_processed_once_per_model(store, table, model):
    snapshots_df = table(
        schemas.CUSTOMER_TAGS,
        *(("c", ["x"], day) for day in ("20250301", "20250302", "20250303")),
    )
    status_df = table(
        schemas.RUN_STATUS, ("20250301", True), ("20250302", True), ("20250303", False)
    )
    services = [model.service, model.service, replace(model.service, name="second")]
    reports = [
        copywriting.process_customer_requests(store, snapshots_df, status_df, service)
        for service in services
    ]

    assert [(report.appended, report.answered) for report in reports] == [
        (2, 2),
        (0, 0),
        (0, 2),
    ]
    assert list(model.calls().values()) == [4]
    assert collect_rows(
        copywriting.customer_responses(store), "model_name", "exec_date"
    ) == expected_rows(
        *(
            (name, day)
            for name in ("recorder", "second")
            for day in ("20250301", "20250302")
        )
    )


def test_json_validation_matches_python_parser(table):
    def is_json(text):
        try:
            return bool(json.loads(text))
        except ValueError:
            return False

    fragments = [
        "",
        " ",
        "]",
        "}",
        ",",
        '"x":[1',
        '"closed":true',
        '"documents":[{"a":2}',
        " junk",
        "{}",
        '"',
    ]
    texts = {'{"a":1}' + "".join(suffix) for suffix in product(fragments, repeat=4)} | {
        '{"a":1}],"closed":true} junk'
    }
    parsed_df = with_parsed_json(
        table("text string", *zip(texts)), "body", "text", "struct<a: int>"
    )
    assert {row.text for row in parsed_df.filter("body IS NOT NULL").collect()} == set(
        filter(is_json, texts)
    )


def test_copy_is_approved_only_if_all_rule_checks_can_be_evaluated_and_pass(table):
    checks = [
        (1, "No freebies.", "banned", ["free", None, "", "免費", "(1+", "No.1"], None),
        (2, "Be brief.", "required", ["May End Early", "提前結束"], None),
        (3, "Be brief.", "max_length", None, 19),
        (4, "Do not promise returns.", "banned", ["guaranteed"], None),
        (5, "Do not promise returns.", "manual", None, None),
        (6, "Half defined.", "max_length", None, None),
        (7, "Odd kind.", None, ["x"], 3),
        (8, None, "banned", ["anything"], None),
    ]
    cases = [
        (None, "Anything", "approved", ()),
        (None, " ", "rejected", ()),
        ("No freebies.", None, "rejected", ()),
        ("No freebies.", "ＦＲＥＥ transfers", "rejected", (1,)),
        ("No freebies.", "轉帳免費用", "rejected", (1,)),
        ("No freebies.", "Get (1+ now", "rejected", (1,)),
        ("No freebies.", "Carefree freedom, no 1 and No.12", "approved", ()),
        ("Be brief.", " may end\nearly. 😀😀😀! ", "approved", ()),
        ("Be brief.", "Twenty characters!!!", "rejected", (2, 3)),
        (
            "Do not promise returns.",
            "We promise 20% returns every year",
            "manual_check",
            (),
        ),
        ("Do not promise returns.", "Guaranteed gains", "rejected", (4,)),
        ("Half defined.", "Save today", "manual_check", ()),
        ("Odd kind.", "Save now", "manual_check", ()),
        ("no freebies.", "Save soon", "manual_check", ()),
    ]
    groups_df = table(
        "group_uuid string, compliance string",
        *((str(n), case[0]) for n, case in enumerate(cases)),
    )
    copy_rows = ((str(n), case[1]) for n, case in enumerate(cases))
    copy_df = table("group_uuid string, copy_text string", *copy_rows, (None, "Lost"))
    reviewed_df = compliance.review_copy(
        copy_df, groups_df, table(schemas.COMPLIANCE_CHECKS, *checks)
    ).drop("group_uuid")
    assert collect_rows(reviewed_df) == expected_rows(
        *(case[1:] for case in cases), ("Lost", "manual_check", ())
    )


class FakeEndpoint:
    """Fake HTTP endpoint that replays responses and records requests and sleeps. Integer responses raise HTTP errors."""

    def __init__(self, *responses):
        self.replies = list(responses)
        self.requests = []
        self.pauses = []

    def post(self, url, headers, body, timeout):
        self.requests.append((headers, json.loads(body)))
        response = self.replies.pop(0)
        if isinstance(response, int):
            raise urllib.error.HTTPError(
                url,
                response,
                "refused",
                {"Retry-After": "7"} if response == 429 else {},
                None,
            )
        return json.dumps(
            {"candidates": [{"content": {"parts": [{"text": response}]}}]}
        ).encode()

    def client(self, **options):
        model = HostedModel(
            "https://model.example.com",
            post=self.post,
            sleep=self.pauses.append,
            **options,
        )
        return model.connect(GenerationSettings())


def test_hosted_client_sends_settings_and_respects_per_task_rate_limit(monkeypatch):
    # Dummy token, not a real credential.
    monkeypatch.setenv("MODEL_TOKEN", "made-up-token")
    endpoint = FakeEndpoint("one", "two")
    generate = endpoint.client(
        requests_per_minute=2, tasks=4, token_variable="MODEL_TOKEN"
    )
    assert [generate("hello", "be brief"), generate("again", "")] == ["one", "two"]

    headers, body = endpoint.requests[0]
    assert headers["Authorization"] == "Bearer made-up-token"
    assert body == {
        "contents": [{"parts": [{"text": "hello"}], "role": "user"}],
        "system_instruction": {"parts": [{"text": "be brief"}]},
        "generation_config": {
            "temperature": 0.5,
            "top_k": 40,
            "top_p": 0.5,
            "max_output_tokens": 1024,
        },
    }
    assert endpoint.pauses == [pytest.approx(120, abs=5)]


def test_hosted_client_retries_only_transient_errors():
    endpoint = FakeEndpoint(503, 429, "done", 400, " ", 500, 500, 500)
    generate = endpoint.client(requests_per_minute=float("inf"), attempts=3)
    assert (generate("hello", ""), endpoint.pauses) == ("done", [1, 7])
    for expected_error in (urllib.error.HTTPError, ValueError, urllib.error.HTTPError):
        with pytest.raises(expected_error):
            generate("hello", "")
    assert not endpoint.replies
